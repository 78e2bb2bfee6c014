"""A strict JSON reader, independent of Spark, for checking results in tests."""

import json


class Malformed(ValueError):
    pass


def _pairs(pairs):
    seen = set()
    for k, _ in pairs:
        if k in seen:
            raise Malformed(f"repeated name {k}")
        seen.add(k)
    return dict(pairs)


def _no_constants(name):
    raise Malformed(name)


def loads(text):
    """The JSON value of text, or Malformed: exactly one value, only JSON white
    space around it, no repeated names, no NaN or Infinity."""
    if text is None:
        raise Malformed("null")
    try:
        return json.loads(text, object_pairs_hook=_pairs, parse_constant=_no_constants)
    except (json.JSONDecodeError, Malformed) as e:
        raise Malformed(str(e)) from e


def is_object(text):
    try:
        return isinstance(loads(text), dict)
    except Malformed:
        return False


def string_member(obj, name, default=None):
    v = obj.get(name)
    return v if isinstance(v, str) else default
