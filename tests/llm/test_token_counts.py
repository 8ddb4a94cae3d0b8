"""Test token counts against encoding each text directly with the tokenizer."""

import os
import random
from functools import partial

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import AddedToken, Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import Metaspace, Whitespace

from rigtally.llm import queries
from rigtally.llm.token_counts import count_tokens
from tests.llm import corpus


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(
    params=[queries.TOKENIZER_FILE, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def path(request):
    return get_tokenizer_path(request.param)


def encoded(path, rows):
    if path.endswith(".model"):
        encode = SentencePieceProcessor(model_file=path).encode
    else:
        encode = partial(Tokenizer.from_file(path).encode, add_special_tokens=False)
    docs = [(row[0], row[1] or "") for row in rows]
    return [(doc_id, len(text.encode()), len(encode(text))) for doc_id, text in docs]


@pytest.mark.parametrize("common_pre_tokens", [0, 40, 100_000])
def test_counts_match_tokenizer(spark, path, common_pre_tokens):
    rng = random.Random(12)
    fragments = [
        *"  \n\n\t \x1c'''.!1²é😀́",
        "s",
        "ll",
        "re",
        "the",
        "The",
        "<|endoftext|>",
    ]
    fragments += ["▁", "<s>", "<|startoftext|>", "<|STARTOFTEXT|>"]
    texts = ["".join(rng.choices(fragments, k=n % 30)) for n in range(1500)]
    texts.append(
        "".join(
            f"the{chr(code_point)}ing 1{chr(code_point)}"
            for code_point in range(0x80, 0xD800, 7)
        )
    )
    texts.append(corpus.generate_text(13, 50_000, per_line=9))
    rows = corpus.with_edge_case_rows(texts)
    counts_df = count_tokens(
        corpus.table(spark, rows), path, common_pre_tokens=common_pre_tokens
    )
    corpus.assert_rows_equal(counts_df, encoded(path, rows))


def test_sample_corpus(spark, ordinary):
    path = get_tokenizer_path(queries.TOKENIZER_FILE)
    expected = encoded(path, queries.read(spark, ordinary, "documents").collect())
    counts_df = queries.document_token_counts(spark, ordinary)
    corpus.assert_rows_equal(counts_df, [(*row, row[2] > 512) for row in expected])


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "<|endoftext|>")]])
def test_tables_without_pre_tokens(spark, path, rows):
    corpus.assert_rows_equal(
        count_tokens(corpus.table(spark, rows), path), encoded(path, rows)
    )


@pytest.mark.parametrize(
    ("cutter", "specials", "reason"),
    [
        (None, [], "no pre-tokenizer"),
        (Metaspace(prepend_scheme="first"), [], "no pre-tokenizer"),
        (Whitespace(), [AddedToken("<mask>", lstrip=True)], "special tokens"),
    ],
)
def test_rejects_tokenizers_with_non_additive_counts(
    spark, tmp_path, cutter, specials, reason
):
    tokenizer = Tokenizer(BPE())
    path = str(tmp_path / "tokenizer.json")
    tokenizer.pre_tokenizer = cutter
    tokenizer.add_special_tokens(specials)
    tokenizer.save(path)
    with pytest.raises(ValueError, match=reason):
        count_tokens(corpus.table(spark, []), path)
