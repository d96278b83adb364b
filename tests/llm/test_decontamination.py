import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from methylmend.llm.decontamination import (
    Benchmark,
    drop_contaminated,
    find_contamination,
)
from methylmend.llm.edit_matching import EditMatcher, find_best_match, tokenize_words
from methylmend.runtime import scratch
from tests.llm.corpus import DOCS_SCHEMA, generate_words, prose
from tests.support import rows

ITEMS_SCHEMA = "item_id long, text string"
WORD = st.sampled_from(["a", "b", "ab", "c"])


def reference_best_match(pattern: list[str], text: list[str]) -> tuple[int, int]:
    column = list(range(len(pattern) + 1))
    best = (len(pattern), -1)
    for end, word in enumerate(text):
        previous, column = column, [0]
        for i, pattern_word in enumerate(pattern):
            column.append(
                min(
                    previous[i] + (pattern_word != word),
                    previous[i + 1] + 1,
                    column[i] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


@given(st.lists(WORD, min_size=1, max_size=80), st.lists(WORD, max_size=120))
def test_bit_parallel_edit_distance_matches_dynamic_programming(pattern, text):
    assert find_best_match(pattern, text) == reference_best_match(pattern, text)


@settings(max_examples=500)
@given(
    st.lists(st.lists(WORD, min_size=1, max_size=12), max_size=4),
    st.lists(st.one_of(WORD, st.just("x x x x x x x x")), max_size=40),
    st.sampled_from([0, 0.25, 0.5]),
)
def test_matcher_finds_all_patterns_within_edit_budget(patterns, parts, max_edit_rate):
    text = " ".join(parts)
    matcher = EditMatcher(enumerate(map(" ".join, patterns)), max_edit_rate)
    best = [
        (i, *reference_best_match(pattern, text.split()))
        for i, pattern in enumerate(patterns)
    ]
    expected = [
        match for match in best if match[1] <= max_edit_rate * len(patterns[match[0]])
    ]
    assert sorted(matcher.matches(text.encode())) == expected


def test_case_punctuation_and_width_are_ignored():
    words = tokenize_words("“STRAßE”,\nｆｕｌｌ_stop 東京")
    assert words == ["strasse", "full", "stop", "東", "京"]


@pytest.mark.parametrize("max_block_chars", [10**6, 250])
def test_detects_edited_items_within_edit_budget(frame, max_block_chars):
    words = generate_words(1, 20)
    other_text = " ".join(generate_words(2, 15))
    edited = " ".join(
        words[:3] + words[4:8] + ["new"] + words[8:12] + ["x", "y"] + words[14:]
    )
    over_budget = " ".join("z" if i % 4 == 2 else word for i, word in enumerate(words))
    items = [
        (1, " ".join(words)),
        (2, other_text),
        (2, other_text),
        (3, None),
        (4, "..."),
        (None, other_text),
    ]
    benchmark = Benchmark(frame(items, ITEMS_SCHEMA), max_block_chars=max_block_chars)
    contaminated = [
        (1, f"{prose(3, 50_000)} {edited.upper()}"),
        (None, other_text),
        (None, other_text),
    ]
    clean = [(2, over_budget), (3, None), (4, ""), (5, prose(4))]
    documents = frame(
        [(*row, 0) for row in contaminated + clean], f"{DOCS_SCHEMA}, _matches int"
    )

    result_rows = find_contamination(documents, benchmark).collect()
    actual = [(doc_id, [*map(tuple, matches)]) for doc_id, matches in result_rows]
    null_id_row = (None, [(None, 0, 14), (2, 0, 14)])
    expected = [
        (1, [(1, 4, 50_019)]),
        null_id_row,
        null_id_row,
        *((i, []) for i, _ in clean),
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert rows(drop_contaminated(documents, benchmark)) == [(*row, 0) for row in clean]


def test_multi_block_matching_does_not_checkpoint_document_text(
    frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "checkpoint_root", lambda spark: str(tmp_path))
    items = [(i, " ".join(generate_words(i, 12))) for i in range(6)]
    benchmark = Benchmark(frame(items, ITEMS_SCHEMA), max_block_chars=300)
    texts = [(i, f"{prose(100 + i, 30_000)} {text}") for i, text in items]
    result = find_contamination(frame(texts, DOCS_SCHEMA), benchmark)
    assert rows(result, "doc_id", "matches.item_id") == [(i, [i]) for i in range(6)]
    file_sizes = [file.stat().st_size for file in tmp_path.rglob("*.parquet")]
    assert (
        len(file_sizes) > 3
        and sum(file_sizes) < sum(len(text) for _, text in texts) / 20
    )


def test_empty_tables_have_no_contamination(frame):
    no_items = Benchmark(frame([], ITEMS_SCHEMA))
    one_item = Benchmark(frame([(1, "a b")], ITEMS_SCHEMA))
    assert rows(drop_contaminated(frame([(1, "a b")], DOCS_SCHEMA), no_items)) == [
        (1, "a b")
    ]
    assert rows(find_contamination(frame([], DOCS_SCHEMA), one_item)) == []
