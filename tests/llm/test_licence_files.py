"""Which files hold a licence, and licences known by their titles."""

from keyflow.llm import licences


def test_usual_names_of_licence_files(spark):
    mit = "Released under the MIT License."
    names = ["LICENSE-MIT.txt", "MIT-LICENSE.txt", "LICENSE-APACHE-2.0", "LICENSE_1_0.txt", "LICENSES/MIT.txt", "COPYING", "licence.md"]
    others = ["license.py", "src/license-check.js", "mylicense", "notes.txt"]
    rows = [(f"{i}/{name}", mit) for i, name in enumerate(names + others)] + [(f"{i}/src/a.c", "int a;") for i in range(len(names + others))]
    rows = [r for r in rows if r[1] != mit or not r[0].endswith("src/a.c")]
    found = {r["path"]: r["licence"] for r in licences.licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert [found[f"{i}/src/a.c"] for i in range(len(names + others))] == ["MIT"] * len(names) + [None] * len(others)
    assert licences.licences(spark.createDataFrame([], "path string, text string")).count() == 0


def test_titles_tell_similar_texts_apart(spark):
    gpl, share = (next(text for name, text in licences.known_licences() if name == wanted and len(text) > 10_000) for wanted in ("GPL-3.0", "CC-BY-SA-4.0"))
    texts = {"GPL-3.0": gpl, "CC-BY-SA-4.0": share, "AGPL-3.0": "  GNU AFFERO GENERAL PUBLIC LICENSE\n   Version 3, 19 November 2007\n" + gpl[80:], "CC-BY-4.0": "Attribution 4.0 International\n\n" + share[50:]}
    rows = [(f"{name}/LICENSE", text) for name, text in texts.items()] * 2
    found = {r["path"]: r["licence"] for r in licences.licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {f"{name}/LICENSE": name for name in texts}
