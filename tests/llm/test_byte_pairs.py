"""Byte-pair encoding and decoding against the tokenizers library."""

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedloom.llm import byte_pairs


def vocabulary(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_same_ids_and_texts_as_the_library():
    rng = random.Random(2)
    rules, library = byte_pairs.BytePairs(vocabulary()), Tokenizer.from_file(vocabulary())
    letters = [*"aZébÄß÷İŞ,.!'sSretvmld  \n\t\xa0\x1c\x85中😀१²0123 　", "<|endoftext|>", " the", "ing"]
    texts = ["".join(rng.choices(letters, k=rng.randrange(60))) for _ in range(4_000)]
    for text in [*texts, "a" * 40_000, "中文" * 9_000]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(rules.encode(text), "<i4").tolist() == ids
        for part in (ids, ids[1:4]):  # a part may begin or end within a character
            assert rules.decode(part) == library.decode(part, skip_special_tokens=False)


def test_columns_of_ids_and_texts(spark):
    texts = spark.createDataFrame([("one two",), (None,)], "text string")
    ids = texts.select(byte_pairs.encoder(vocabulary())("text").alias("ids"))
    assert ids.select(byte_pairs.decoder(vocabulary())("ids")).collect() == [("one two",), ("",)]


def test_digests_of_odd_rows(spark):
    texts = ["Hello world", "Hello world", None, "", "<|endoftext|> again", "word " * 60_000]
    docs = spark.createDataFrame([(k or None, t, 7) for k, t in enumerate(texts)], "doc_id long, text string, ids long")
    found = {r.doc_id or 0: r for r in byte_pairs.token_digests(docs, vocabulary()).collect()}
    library = Tokenizer.from_file(vocabulary())
    for k, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        digests = [hashlib.sha256(s.encode()).hexdigest() for s in (",".join(map(str, ids)), text or "")]
        assert [found[k].n_tokens, found[k].ids_sha256, found[k].decoded_sha256] == [len(ids), *digests]
    assert byte_pairs.token_digests(docs.limit(0), vocabulary()).count() == 0


def test_other_kinds_of_vocabulary_are_refused():
    with pytest.raises(ValueError, match="byte-level"):
        byte_pairs.BytePairs(vocabulary("word_bpe_49k.json"))
