import random
import textwrap

import pytest

from methylmend.llm.licence_notices import TEMPLATES
from methylmend.llm.licences import containment_join, distinct_labels, scan_licences
from tests.llm.corpus import DOCS_SCHEMA, prose
from tests.support import rows


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_containment_join_has_no_missing_or_duplicate_pairs(frame, threshold):
    rng = random.Random(threshold)

    def generate_token_set(max_size: int) -> list[int]:
        return list(
            {int(30 * rng.random() ** 2) for _ in range(rng.randint(0, max_size))}
        )

    blocks = [generate_token_set(40) for _ in range(300)]
    templates = [generate_token_set(14) for _ in range(30)]
    blocks_df = frame(enumerate(blocks), "block int, tokens array<int>")
    scored_pairs = [
        (i, j, len({*block} & {*template}) / len(template))
        for i, block in enumerate(blocks)
        for j, template in enumerate(templates)
        if template
    ]
    expected = [pair for pair in scored_pairs if pair[2] >= threshold]
    assert rows(containment_join(blocks_df, templates, 30, threshold)) == expected


def test_detects_notices_when_wrapped_reworded_or_at_large_offsets(frame):
    mit_notice = next(text for label, text in TEMPLATES if label == "mit")
    wrapped = textwrap.fill(
        mit_notice.replace("hereby ", ""), 60, subsequent_indent="# "
    )
    expected = {
        f"{prose(1, 40_000)}\n{wrapped}": ["mit"],
        "Version 2.0 of the APACHE license applies.": ["apache-2.0"],
        "Licensed under CC BY-NC 4.0.": ["cc-by", "cc-by-nc"],
        "She studied under the dean at MIT.\nHer license came later.": [],
        "She studied under the dean at MIT. Her driving license came later.": [],
        "Under the dean at MIT she got a driving license": [],
        "Send it by Friday and cc the NC office.": [],
        **{
            textwrap.fill(f"{prose(3, 20)} {mit_notice}", width): ["mit"]
            for width in (100, 120, 999)
        },
        next(text for label, text in TEMPLATES if label == "mpl-2.0"): ["mpl-2.0"],
        prose(2): [],
        "": [],
        None: [],
    }
    documents = frame(
        [(i, t, 0) for i, t in enumerate(expected)], f"{DOCS_SCHEMA}, row int"
    )
    result = scan_licences(documents).select(
        "doc_id", distinct_labels("places", "notices")
    )
    assert rows(result) == list(enumerate(expected.values()))


def test_reports_all_phrase_and_notice_matches_per_row(frame):
    text = "A a a.\nÉa a, A-a b"
    result = scan_licences(
        frame([(None, text)] * 2, DOCS_SCHEMA), [("t", "b A")], {"a a": "p", "": "q"}
    )
    phrase_matches = [(0, "p"), (1, "p"), (4, "p"), (5, "p")]
    notice_matches = [(3, "t", 0, 1.0)]
    assert result.collect() == [(None, 8, phrase_matches, notice_matches)] * 2


def test_empty_input_or_patterns_return_no_matches(frame):
    assert rows(scan_licences(frame([], DOCS_SCHEMA))) == []
    assert rows(scan_licences(frame([(1, "cc by")], DOCS_SCHEMA), [], {})) == [
        (1, 2, [], [])
    ]
