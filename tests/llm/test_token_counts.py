import os
import random
from pathlib import Path

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from methylmend.llm.queries import VOCABULARY_FILE
from methylmend.llm.token_counts import PieceCounter, UnigramVocabulary, count_tokens
from tests.llm.corpus import DOCS_SCHEMA, prose
from tests.support import rows


@pytest.fixture(scope="module")
def model_file() -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE)


def full_tokenizer(vocabulary: UnigramVocabulary) -> Tokenizer:
    byte_pieces = [
        (f"<0x{byte:02X}>", 0.0) for byte in range(256) if vocabulary.byte_fallback
    ]
    pieces = [("<unk>", 0.0), *byte_pieces, *vocabulary.scores.items()]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, vocabulary.byte_fallback))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(split=not vocabulary.spans_words)
    return tokenizer


@settings(max_examples=1000, deadline=None)
@given(
    st.dictionaries(
        st.text("ab▁é", min_size=1, max_size=4),
        st.sampled_from([-1.0, -2.0, -3.0, -0.1, -0.2, -0.3]),
        min_size=1,
        max_size=25,
    ),
    st.booleans(),
    st.text("aaabbb é▁\n字"),
)
def test_counts_match_tokenizer_with_tied_scores(scores, byte_fallback, text):
    vocabulary = UnigramVocabulary(scores, byte_fallback)
    expected = len(full_tokenizer(vocabulary).encode(text))
    assert PieceCounter(vocabulary).count_text(text.encode()) == expected


@settings(max_examples=500, deadline=None)
@given(
    st.dictionaries(
        st.text("ab▁]", min_size=2, max_size=4), st.sampled_from([-1.0, -2.0, -3.0])
    ),
    st.text("aab]   ▁\n"),
)
def test_counts_match_tokenizer_when_pieces_span_words(scores, text):
    vocabulary = UnigramVocabulary(
        {"▁": -2.0} | scores, byte_fallback=True, spans_words=True
    )
    expected = len(full_tokenizer(vocabulary).encode(text))
    assert PieceCounter(vocabulary).count_text(text.encode()) == expected


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(
        st.text("aéè.▁", min_size=1, max_size=3), st.sampled_from([-1.0, -2.0, -3.0])
    ),
    st.booleans(),
    st.lists(st.text("aaéèĩ.  ▁\n字"), max_size=6),
)
def test_batched_texts_are_counted_independently(scores, byte_fallback, texts):
    vocabulary = UnigramVocabulary(
        {"▁": -2.0} | scores, byte_fallback, spans_words=True
    )
    expected = [len(full_tokenizer(vocabulary).encode(text)) for text in texts]
    assert (
        PieceCounter(vocabulary).count_texts([text.encode() for text in texts])
        == expected
    )


def test_tie_break_prefers_longest_last_piece_over_fewest_pieces():
    scores = {"▁": -1.0, "a": -1.0, "bc": -1.0, "▁ab": -2.0, "c": -1.0, "b": -9.0}
    assert full_tokenizer(UnigramVocabulary(scores)).encode("abc").tokens == [
        "▁",
        "a",
        "bc",
    ]
    assert PieceCounter(UnigramVocabulary(scores)).count_text(b"abc") == 3


def test_count_tokens_matches_tokenizer_for_every_row(frame, model_file):
    vocabulary = UnigramVocabulary.from_sentencepiece(model_file)
    texts = [
        None,
        "",
        "  ",
        "😀\x00 <s>",
        "ab" * 20_000,
        prose(1, 30_000),
        prose(2),
        prose(2),
    ]
    texts.append("def f(x):\n        if x:\n                return x\n" * 20)
    tokenizer = full_tokenizer(vocabulary)
    docs_df = frame(
        [(None, text, -1) for text in texts], f"{DOCS_SCHEMA}, n_tokens int"
    )
    actual = [tuple(row) for row in count_tokens(docs_df, vocabulary).collect()]
    assert actual == [(None, text, len(tokenizer.encode(text or ""))) for text in texts]
    assert rows(count_tokens(frame([], DOCS_SCHEMA), vocabulary)) == []


def test_ranked_vocabulary_approximates_source_tokenizer_count(model_file):
    text = prose(3, 5000)
    counter = PieceCounter(UnigramVocabulary.from_sentencepiece(model_file))
    reference_tokens = sentencepiece.SentencePieceProcessor(
        model_file=model_file
    ).encode(text)
    assert counter.count_text(text.encode()) == pytest.approx(
        len(reference_tokens), rel=0.05
    )


def test_from_tokenizer_json_loads_unigram_and_rejects_bpe(tmp_path):
    vocabulary = UnigramVocabulary({"▁a": -1.5, "b": -2.25}, byte_fallback=True)
    full_tokenizer(vocabulary).save(path := str(tmp_path / "tokenizer.json"))
    assert UnigramVocabulary.from_tokenizer_json(path) == vocabulary
    Tokenizer(models.BPE()).save(path)
    with pytest.raises(ValueError, match="no Unigram"):
        UnigramVocabulary.from_tokenizer_json(path)


@pytest.fixture(scope="module")
def tied_scores() -> dict[str, float]:
    rng = random.Random(0)
    stems = ["".join(rng.choices("abfié", k=rng.randint(1, 3))) for _ in range(90)]
    pieces = ["▁", *stems[:60], *[f"▁{stem}" for stem in stems[60:]]]
    return {piece: rng.choice([-0.5, -1.0, -1.5]) for piece in pieces}


@pytest.fixture(scope="module")
def untidy_texts() -> list[str]:
    """Generate texts with uppercase, ligatures, full-width letters, combining accents and irregular whitespace."""
    rng = random.Random(1)
    parts = [*"aabbfi  \t\n\xa0ABﬁａé字▁", "e\u0301"]
    return ["".join(rng.choices(parts, k=length)) for length in [*range(200), 20_000]]


def count_tokens_in_spark(
    frame, texts: list[str], vocabulary: UnigramVocabulary
) -> list[int]:
    counts_df = count_tokens(frame(enumerate(texts), DOCS_SCHEMA), vocabulary)
    return [n_tokens for _, n_tokens in rows(counts_df, "doc_id", "n_tokens")]


@pytest.mark.parametrize("marks_start", [True, False])
def test_count_tokens_applies_sentencepiece_unigram_normaliser(
    frame, tmp_path, tied_scores, untidy_texts, marks_start
):
    normaliser_proto = sentencepiece.SentencePieceNormalizer(
        rule_name="nmt_nfkc_cf"
    ).serialized_model_proto()
    model = ModelProto.FromString(normaliser_proto)
    model.normalizer_spec.add_dummy_prefix = marks_start
    model.normalizer_spec.remove_extra_whitespaces = (
        model.normalizer_spec.escape_whitespaces
    ) = True
    model.pieces.add(piece="<unk>", type="UNKNOWN")
    for piece, score in tied_scores.items():
        model.pieces.add(piece=piece, score=score)
    (path := tmp_path / "unigram.model").write_bytes(model.SerializeToString())

    encoded = sentencepiece.SentencePieceProcessor(model_file=str(path)).encode(
        untidy_texts
    )
    vocabulary = UnigramVocabulary.from_sentencepiece(path)
    assert count_tokens_in_spark(frame, untidy_texts, vocabulary) == list(
        map(len, encoded)
    )


@pytest.mark.parametrize("splits_words", [True, False])
def test_count_tokens_applies_tokenizer_json_normaliser(
    frame, tmp_path, tied_scores, untidy_texts, splits_words
):
    tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0), *tied_scores.items()], 0))
    tokenizer.normalizer = normalizers.Sequence(
        [normalizers.NFKC(), normalizers.Lowercase()]
    )
    if splits_words:
        steps = [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Metaspace()]
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(steps)
    tokenizer.save(path := str(tmp_path / "tokenizer.json"))

    expected = [len(tokenizer.encode(text)) for text in untidy_texts]
    vocabulary = UnigramVocabulary.from_tokenizer_json(path)
    assert count_tokens_in_spark(frame, untidy_texts, vocabulary) == expected
