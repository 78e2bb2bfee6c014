"""Finding credentials in text that may hold source code or configuration.

Besides fixed patterns, assignments are read as pairs of name and literal;
literals pass on through names that are assigned to other names, and count as
secrets when a sensitive name receives them.  In lines of configuration files
(``NAME=value``, ``name: value``) values need no quotes.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Patterns of known credentials, the group that carries the secret, and its least length.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
#: How strongly a word in a name says that its value is secret.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "pass": 0.7, "secret": 1.0, "token": 0.9, "apikey": 1.0,
             "credential": 0.9, "credentials": 0.9, "auth": 0.6, "bearer": 0.8, "private": 0.5, "key": 0.5, "signature": 0.5, "salt": 0.5, "dsn": 0.6}
#: Values that stand for a secret without being one.
PLACEHOLDER = re.compile(r"(?i)\A(?:\W*|x+|\*+|true|false|null|none|nil|changeme|example|password|secret|token|your.*|<.*>|\$\{.*\}|%\(?.*\)?s?)\Z")
OPERATOR = re.compile(r":=|=>|[:=]")
#: Patterns named BACK run over the reversed text, from an operator towards
#: the start, so that names of any length are read in one pass.
NAME_BACK = re.compile(r"""[ \t]*+["'\]]*+([\w.-]*[A-Za-z_])""", re.ASCII)
#: A type between name and operator: ``var name string = "..."``.
VAR_BACK = re.compile(r"[ \t]*+[\w.*\[\]]++[ \t]++(\w*[A-Za-z_])[ \t]+(?:rav|tsnoc)\b", re.ASCII)
#: ``set`` or ``with`` before a name that is called: ``setPwd("...")``.
SETTER_BACK = re.compile(r"(\w*?[A-Za-z])_?(?:tes|htiw)(?!\w)", re.ASCII)
#: What may stand before the name in a line of a configuration file: an
#: indentation, then ``export``, ``set``, ``ENV`` or list marks.
LINE_BACK = re.compile(r"""["']?(?:[ \t]+(?:tropxe|tes|VNE|-))*([ \t]*)(?:\n|\Z)""")
#: Names that are followed by their value without an operator: macros,
#: arguments after a name (``getenv("DB_PWD", "...")``) and attributes.
NAMED = (re.compile(r"#[ \t]*define[ \t]+([A-Za-z_]\w*)[ \t]+", re.ASCII), re.compile(r"""\(\s*["']([A-Za-z_][\w.-]*)["']\s*,""", re.ASCII),
         re.compile(r"""name=["']([A-Za-z_][\w.-]*)["']\s+value=""", re.ASCII))
CALL = re.compile(r"""\((?=\s*["'])""")
ELEMENT = re.compile(r"<([A-Za-z_][\w.:-]*+)(?:\s[^<>]*+)?>\s*+([^<>]*[^<>\s])\s*</\1\s*>", re.ASCII)
#: A string, or the name of a constant, perhaps inside a constructor.
PART = re.compile(r"""\s*+(?:(?:new[ ]+[\w.]+|[A-Z]\w*|str|bytes)\(\s*+)?(?:[rbuf]{0,2}(?:\"{3}(.*?)\"{3}|'{3}(.*?)'{3}|"((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)'|`([^`\n]*)`)"""
                  r"""|([A-Za-z_][\w.]*+)(?=[ \t]*(?:[;,#)+\n]|\Z)))""", re.ASCII | re.DOTALL)
PLUS = re.compile(r"\)?\s*+\+(?![+=])")
#: A type between a name and its value: ``: str = "..."``; brackets are
#: skipped between the two patterns.
TYPE = re.compile(r"[ \t]*&?(?:'\w+[ \t]+)?[A-Za-z_][\w.:]*+", re.ASCII)
TYPE_END = re.compile(r"[?!]?(?:[ \t]*\|[ \t]*[A-Za-z_][\w.]*)*[ \t]*=(?![=>])", re.ASCII)
BRACKET = re.compile(r"[\[\](){}<>\n]")
#: A YAML block: the lines below, as far as they are indented like the first.
BLOCK = re.compile(r"[ \t]*[|>][-+\d]*[ \t]*\r?\n([ \t]+)(\S[^\n]*(?:\n\1[^\n]*)*)")
SECTION = re.compile(r"^[ \t]*\[[^\]\n]+\][ \t]*\r?$", re.MULTILINE)
#: Unquoted values that are code, references or types.
CODE = re.compile(r"""(?i:string|number|boolean|integer|object|bytes|secretstr|unknown|required|optional|any)\b|[\[{"'`]|\$[({A-Za-z_]|[A-Za-z_][\w.]*[(\[<]|(?:new|await|lambda|function|not)[ ]|.*[,;({\[]\Z|[A-Za-z_]\w*(?:\.[A-Za-z_]\w*)+\Z""", re.ASCII)
#: Names made of several words. Unquoted values of several words belong to
#: these or to a passphrase; after any other name they are prose.
COMPOUND = re.compile(r"(?i:passphrase)|[a-zA-Z0-9][_.-][a-zA-Z0-9]|[a-z][A-Z]")
PRIVATE_KEY = re.compile(r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----(?:[^-]++|-(?!----))*+-----END [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----")
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def sensitivity(name: str) -> float:
    """From 0 to 1: how likely a name holds a secret; its parts add up."""
    parts = [p.lower() for p in NAME_WORD.findall(name)]
    return min(1.0, sum(SENSITIVE.get(p, 0.0) for p in parts) + ("api" in parts and "key" in parts) * 0.5)


def strength(value: str) -> float:
    """From 0 to 1: how much a literal looks like a secret rather than prose."""
    if len(value) < 6 or PLACEHOLDER.match(value):
        return 0.0
    counts = Counter(value)
    bits = -sum(n / len(value) * log2(n / len(value)) for n in counts.values())
    return min(1.0, bits / 3) * (0.5 if " " in value else 1.0)


@dataclass(eq=False)
class Value:
    """What a name was given: literals and the values of other names."""
    literals: list[tuple[int, int]] = field(default_factory=list)
    others: list[Value] = field(default_factory=list)
    short: str = ""
    strength: float = 0.0

    def add(self, text: str, start: int, end: int) -> None:
        self.literals.append((start, end))
        self._join(text[start:end] if end - start < 6 else "", strength(text[start:end]))

    def refer(self, other: Value) -> None:
        self.others.append(other)
        self._join(other.short if len(other.short) < 6 else "", other.strength)

    def _join(self, short: str, strong: float) -> None:
        """Parts too short to be secrets may form one together."""
        self.short += short
        self.strength = max(self.strength, strong)


def closing_brackets(text: str) -> dict[int, int]:
    """Where each bracket that is closed in its line ends."""
    opened, ends = [], {}
    for bracket in BRACKET.finditer(text):
        sign = bracket[0]
        if sign == "\n":
            opened.clear()
        elif sign in "[({<":
            opened.append((sign, bracket.start()))
        else:
            while sign != ">" and opened and opened[-1][0] == "<":
                opened.pop()
            if opened and opened[-1][0] + sign in ("[]", "()", "{}", "<>"):
                ends[opened.pop()[1]] = bracket.end()
    return ends


def expression(text: str, at: int, constants: dict[str, Value]) -> tuple[Value, int] | None:
    """Literals and known constants joined by ``+`` from ``at``, and their end."""
    value, end = Value(), 0
    while part := PART.match(text, at):
        if part.lastindex < 6:
            value.add(text, *part.span(part.lastindex))
        elif part[6] in constants:
            value.refer(constants[part[6]])
        elif not end and not PLUS.match(text, part.end()):
            return None
        end = part.end()
        plus = PLUS.match(text, end)
        if not plus:
            break
        at = plus.end()
    value.strength = max(value.strength, strength(value.short))
    return (value, end) if value.literals or value.others else None


def plain_value(text: str, name: str, indent: str, operator: re.Match[str], sections: bool) -> tuple[int, int] | None:
    """Span of the unquoted value of a configuration line, to its end or
    comment, or of the block below it; None where it reads as code or prose."""
    at = operator.end()
    block = BLOCK.match(text, at) if operator[0] == ":" else None
    if block:
        return block.span(2) if len(block[1]) > len(indent) else None
    end = text.find("\n", at)
    rest = text[at:end if end >= 0 else len(text)]
    comment = re.search(r"[ \t][#;]", rest)
    rest = rest[:comment.start()] if comment else rest
    value = rest.strip()
    if not value or CODE.match(value) or (" " in value and not COMPOUND.search(name)):
        return None
    digits = any(c.isdigit() for c in value)
    mixed = digits and value.lower() != value.upper()
    if operator[0] == ":":
        fits = rest[0] in " \t"
    elif rest[0] in " \t" or text[operator.start() - 1] in " \t":
        fits = sections or (mixed and value != value.lower() and value != value.upper())
    else:
        fits = mixed or not indent
    if " " in value and name.istitle() or sensitivity(name) < 0.9 and not mixed:
        fits = False
    start = at + rest.index(value)
    return (start, start + len(value)) if fits else None


def assignments(text: str) -> Iterator[tuple[str, Value]]:
    """Every name in the text that is given a value, with that value."""
    back, size, read = text[::-1], len(text), 0
    sections, brackets = SECTION.search(text) is not None, None
    constants: dict[str, Value] = {}
    leads = [m for pattern in (OPERATOR, CALL, *NAMED) for m in pattern.finditer(text)]
    for lead in sorted(leads, key=re.Match.start):
        if lead.start() < read:
            continue
        at, before = lead.end(), (size - lead.start(), size - read)
        if lead.re is CALL:
            name = SETTER_BACK.match(back, *before)
        else:
            name = lead if lead.lastindex else NAME_BACK.match(back, *before)
        if not name:
            continue
        if lead[0] == ":" and (kind := TYPE.match(text, at)):
            close = kind.end()
            if text[close:close + 1] in ("[", "<"):
                brackets = closing_brackets(text) if brackets is None else brackets
                close = brackets.get(close, close)
            typed = TYPE_END.match(text, close)
            at = typed.end() if typed else at
        found = expression(text, at, constants)
        if not found and lead.re is OPERATOR and (line := LINE_BACK.match(back, name.end())):
            span = plain_value(text, name[1][::-1], line[1], lead, sections)
            if span:
                found = Value(), span[1]
                found[0].add(text, *span)
        if found:
            value, read = found
            if lead.re is OPERATOR:
                name = VAR_BACK.match(back, *before) or name
            called = name[1] if name is lead else name[1][::-1]
            constants[called] = value
            yield called, value


def assigned_secrets(text: str, least: float = 0.5) -> list[tuple[str, int, int]]:
    """Spans of literals that reach a sensitive name, directly or through
    other names assigned before."""
    found = {("literal", *m.span(2)) for m in ELEMENT.finditer(text) if sensitivity(m[1]) > 0.5 and sensitivity(m[1]) * strength(m[2]) >= least}
    secret = [value for name, value in assignments(text) if sensitivity(name) * value.strength >= least]
    seen = set(secret)
    while secret:
        value = secret.pop()
        found.update(("literal", *span) for span in value.literals if span[0] < span[1])
        fresh = set(value.others) - seen
        seen |= fresh
        secret.extend(fresh)
    return sorted(found, key=lambda s: s[1:])


def spans(text: str) -> list[tuple[str, int, int]]:
    """All secrets as (kind, start, end) in code points, by start and then in
    the order of kinds; literals inside a fixed pattern's span aren't repeated."""
    base = [(kind, *m.span()) for kind, (pattern, group, least) in PATTERNS.items() for m in pattern.finditer(text) if len(m[group]) >= least]
    base += [("private_key", *m.span()) for m in PRIVATE_KEY.finditer(text)]
    more = [s for s in assigned_secrets(text) if not any(b <= s[1] and s[2] <= e for _, b, e in base)]
    return sorted(base + more, key=lambda s: s[1])


def _spans(texts: pa.Array) -> pa.Array:
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    return pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans(t.as_py() or "")] for t in texts], pa.list_(kind))


def find(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with ``secrets``: an array of kind, start and end (code points,
    end exclusive).  A null or empty text has none.  A column of that name is
    replaced."""
    return df.withColumn("secrets", F.arrow_udf(_spans, "array<struct<kind: string, start: int, end: int>>")(F.col(text)))


def redacted(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """The text with every stretch covered by secrets replaced by ``mark``."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(state: Column, s: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        fresh = s["end"] > state["at"]
        return F.struct(F.concat(state["done"], gap, F.when(s["start"] >= state["at"], mark).otherwise("")).alias("done"),
                        F.when(fresh, s["end"]).otherwise(state["at"]).alias("at"))

    joined = F.aggregate(secrets, start, step, lambda state: F.concat(state["done"], F.substring(text, state["at"] + 1, F.length(text))))
    return F.when(F.size(secrets) > 0, joined).otherwise(text)
