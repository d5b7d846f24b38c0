"""Helpers for building small test corpora. All words, texts and addresses are synthetic."""

import re
from functools import cache

import pyarrow.parquet as pq
from tokenizers import Tokenizer

from riskloom.llm.tokenizing import resolve_tokenizer_path
from riskloom.runtime import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "Ünïcödé 漢字 😀 é\N{NO-BREAK SPACE}end",
    "a\x0bb\x0cc\x00d",
    "12 + 34 = 46",
]


def documents(spark, texts, ids=None):
    """Create a documents DataFrame from ``texts``, numbered from 0 unless ``ids`` is given."""
    return create_local_dataframe(
        spark,
        zip(range(len(texts)) if ids is None else ids, texts),
        "doc_id bigint, text string",
    )


def read_rows(tables_dir, name="documents"):
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def generate_words(rng, count, vocab_size=100_000):
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def generate_text(rng, count, vocab_size=100_000):
    return " ".join(generate_words(rng, count, vocab_size))


def replace_random_words(rng, text, n_edits):
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"e{rng.randrange(10**6)}"
    return " ".join(words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def maximal_runs(flags):
    return [match.span() for match in re.finditer(b"\x01+", bytes(flags))]


@cache
def _tokenizer(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def encode(name, text):
    """Encode the full text directly with the named tokenizer, without adding special tokens."""
    return _tokenizer(name).encode(text or "", add_special_tokens=False)
