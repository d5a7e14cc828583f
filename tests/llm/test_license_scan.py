import textwrap

import pytest

from tabscope.llm.license_scan import TEMPLATES, _words, compare_wording, scan_licenses, scan_text
from tests.llm.texts import SCHEMA, documents, odd_documents, prose

_TEMPLATES = tuple(TEMPLATES)


def test_each_template_is_found_in_prose():
    for name, notice in TEMPLATES:
        found = scan_text(f"{prose(1, 40)}\n{notice}\n{prose(2, 40)}", tuple(TEMPLATES))
        assert (name, 4, 4, 0, 0) in [(x[0], x[1], x[2], x[4], x[5]) for x in found], notice


def test_wording_decides(spark):
    mit = next(text for name, text in TEMPLATES if len(text) > 200)
    texts = [mit.replace("free of charge", "without charge"), "We talked about the license of the band.",
             "This work is licensed under the GNU General Public License, version 2.",
             prose(7, 30) + "\n" + textwrap.fill(mit, 78) + "\n" + prose(8, 30), "Driving licence 3 and the MIT campus"]
    found = {(r.doc_id, r.license): r for r in scan_licenses(documents(spark, texts)).collect()}
    assert set(found) == {(0, "MIT"), (2, "GPL-2.0-only"), (3, "MIT")}
    assert found[0, "MIT"].missing_words == 2 and found[0, "MIT"].added_words == 1


def test_odd_rows(spark):
    assert scan_licenses(odd_documents(spark)).count() == 0
    assert scan_licenses(spark.createDataFrame([], SCHEMA)).count() == 0


def _notice(name: str) -> str:
    return textwrap.fill(max((t for n, t in TEMPLATES if n == name), key=len), 70)


def _found(text: str) -> list[str]:
    return [x[0] for x in scan_text(text, _TEMPLATES)]


@pytest.mark.parametrize("name", sorted({n for n, _ in TEMPLATES}))
def test_every_notice_has_its_own_name(name):
    assert _found(f"some code\n{_notice(name)}\nmore code") == [name]


def test_all_notices_of_a_block_are_found():
    names = ["Apache-2.0", "MIT", "MPL-2.0", "GPL-3.0-or-later", "CC0-1.0", "MIT"]
    text = "\n\n".join(map(_notice, names))
    assert _found(text) == names
    ranges = [x[1:3] for x in scan_text(text, _TEMPLATES)]
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))


def test_a_version_without_template_gets_no_other_name():
    assert _found(_notice("GPL-3.0-or-later").replace("3", "9")) == []


def test_own_template_needs_no_usual_word():
    own = ("Zlib", "This software is provided as it is, without any express or implied warranty, and its authors are "
                   "never held liable for any damages arising from its use.")
    assert scan_text(f"{prose(1, 30)}\n{own[1]}\n{prose(2, 30)}", (own,))[0][:3] == ("Zlib", 3, 3)


def test_many_notices_in_one_text():
    text = "\n".join(f"{_notice(name)}\n{prose(i, 9)}" for i, name in enumerate(["MIT", "ISC", "GPL-2.0-only"] * 40))
    assert _found(text) == ["MIT", "ISC", "GPL-2.0-only"] * 40


@pytest.mark.parametrize("name, notice", TEMPLATES[::3])
def test_changed_words_as_by_comparison_with_every_place(name, notice):
    """One word that names nothing is changed; comparing the template with each place finds the same lines."""
    words = notice.split()
    long = [i for i, x in enumerate(words) if x in {"This", "work", "free", "following", "terms", "copyright"}]
    changed = " ".join("other" if i == long[0] else x for i, x in enumerate(words)) if long else notice
    text = f"{prose(3, 40)}\n{changed}\n{prose(4, 40)}"
    lines = text.split("\n")
    close = {(n, i) for n, t in TEMPLATES for i, line in enumerate(lines)
             if (m := compare_wording(_words(line), _words(t))) and m[2] + m[3] <= int(0.1 * len(_words(t)))}
    assert {(x[0], x[1]) for x in scan_text(text, _TEMPLATES)} <= close
    assert bool(close) == bool(scan_text(text, _TEMPLATES))
