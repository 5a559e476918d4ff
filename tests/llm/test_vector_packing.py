"""Packing under several limits, against direct tokenization. All texts are made up for the test."""

import os

import numpy as np
import pytest

from disputelens.llm import vector_packing
from disputelens.llm.vector_packing import Limits

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = ["", None, " ", "?!", "one", "one", "it's  don't\n\n 1st été", "<|endoftext|> 你好", "long " * 20_000, "x" * 9_000]


def examples(spark):
    rows = [(i, t, None, "x") for i, t in enumerate(ODD)]
    rows += [(len(ODD) + i, "yes it is " * (i % 9), "what is it? " * (i % 7), "x") for i in range(300)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, prompt string, ids string"), rows


@pytest.mark.parametrize("limits", [Limits(64, 3, 40), Limits(64, 1, 64), Limits(100, 50, 100), Limits(2048)])
def test_every_id_has_one_place_within_all_limits(spark, limits):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)

    def ids(text):
        return tokenizer.encode(text or "", add_special_tokens=False).ids

    df, rows = examples(spark)
    packed = vector_packing.pack_examples(df.repartition(2), TOKENIZER, limits=limits, prompt_column="prompt").toPandas()
    want = {i: (ids(prompt), ids(text) + [1]) for i, text, prompt, _ in rows}
    assert set(packed.doc_id) == set(want)
    for doc_id, own in packed.sort_values("start").groupby("doc_id"):
        prompt, text = want[doc_id]
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == prompt + text
        assert (own.start == own.length.cumsum() - own.length).all() and set(own.doc_tokens) == {len(prompt + text)}
        assert own.loss_tokens.sum() == len(text)
    sequences = packed.sort_values("offset").groupby("sequence_id")
    for _, own in sequences:
        assert (own.offset == own.length.cumsum() - own.length).all()
        assert len(own) <= limits.segments and own.loss_tokens.sum() <= limits.loss_tokens
    total = sequences.length.sum()
    assert ((total == limits.tokens) | (total & (total - 1) == 0)).all()  # no padding anywhere


def test_only_examples_that_are_too_long_are_cut_while_there_are_any(spark):
    df, rows = examples(spark)
    packed = vector_packing.pack_examples(df.coalesce(1), TOKENIZER, limits=Limits(256), prompt_column="prompt").toPandas()
    cut = packed[packed.length < packed.doc_tokens]
    assert (cut.doc_tokens > 256).mean() > 0.95


def test_no_examples_give_no_rows(spark):
    assert vector_packing.pack_examples(examples(spark)[0].limit(0), TOKENIZER).count() == 0
    with pytest.raises(ValueError):
        vector_packing.pack_examples(examples(spark)[0], TOKENIZER, limits=Limits(segments=0))
