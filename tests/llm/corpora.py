"""Test corpus generators. All text, URLs and credentials here are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerloom.runtime.frames import create_local_df

_SYLLABLES = "ba ko mi ter sul an ri vo pé lün ga shi om et nu dra fe lo wy ix".split()
_COMMON_WORDS = "the of and a to in is".split()


def generate_prose(seed, num_words):
    """Generate ``num_words`` words of synthetic sentences, about a third of which are stop words."""
    rng, words = random.Random(seed), []
    for _ in range(num_words):
        word = (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        word = word.capitalize() if not words or words[-1].endswith(".") else word
        words.append(word + rng.choice([""] * 12 + [".", ","]))
    return " ".join(words)


def replace_random_words(text, seed, num_replacements):
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_replacements):
        words[i] = "".join(rng.choices(_SYLLABLES, k=4))
    return " ".join(words)


def junk(seed):
    """Generate low-quality text: all caps, symbol noise, repeated words or a navigation menu."""
    words = generate_prose(seed, 60).split()
    variants = (
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(f"{word}###" for word in words),
        " ".join(word for word in words[:6] for _ in range(12)),
        " | ".join(words),
    )
    return variants[seed % len(variants)]


BENCHMARK = {
    item_id: generate_prose(f"item {item_id}", 15 + 2 * item_id)
    for item_id in range(20)
}
URLS = [
    *(
        "https://Example.ORG/es/1",
        "http://a.example.org/en/12?x=/es/",
        "http://example.org/en/2#/es/",
    ),
    *(
        "http://notexample.org/es/",
        "https://example.org",
        "https://example.org?/es/",
        "http://org/",
        "x://com/de/",
    ),
    *(
        "http://a.com/DE/",
        "http://a.com:80/de/",
        "http://casino.com/fr/",
        "http://a.net/r?u=http://a.com/de/",
    ),
    *(
        "http://É.com/de/\n",
        "http://a\n.com/de/",
        "://.com/fr/x",
        "a.com/de/",
        "",
        None,
        "http://best-casino.net/",
    ),
]


def generate_edge_case_texts():
    """Generate edge-case texts keyed by document id.

    Covers clean text, exact and near duplicates, shared lines and passages, benchmark leaks, secrets, low-quality
    text, unusual characters and very long documents.
    """
    base = generate_prose("base", 200)
    passage = generate_prose("passage", 55)
    footers = ["All rights reserved by Nobody", " ALL RIGHTS RESERVED BY NOBODY\r"]
    texts = [
        *(None, "", " \t\r\n", "one", "One", "one two three"),
        *("a\0b c\u00a0d\u2003e", "😀 İ ß ǅ J\u030c ▁x <s> <|endoftext|>"),
        *(base, base, base.upper(), base.replace(" ", "\v"), f"  {base}\n"),
        *(
            replace_random_words(base, num_replacements, num_replacements)
            for num_replacements in range(1, 12)
        ),
        *(
            f"{generate_prose(seed, seed)} {passage} {generate_prose(-seed, 40)}"
            for seed in range(8)
        ),
        *(
            f"{generate_prose(seed, 30)}\n{line}\nshort\n{line}"
            for seed, line in enumerate(footers * 2, 20)
        ),
        *("ééééééééé\néééééééééé\n", "ééééééééé\nÉÉÉÉÉÉÉÉÉÉ\néééééééééé\n\n"),
        *("la " * 70, "tick tock " * 30, "x" * 70_000),
        *(
            f"{generate_prose(seed, 80)} {BENCHMARK[seed % 20]} {generate_prose(-seed, 50)}"
            for seed in range(100, 104)
        ),
        f'{generate_prose(1, 9)} 😀 Token = "{"0123abcd" * 4}" AKIA{"TEST" * 4} password=abc token: token: abcdefgh',
        generate_prose("long", 40_000) + " " + generate_prose("long", 300),
        *(generate_prose(seed, 20 + seed % 200) for seed in range(1000, 1120)),
        *map(junk, range(2000, 2040)),
    ]
    doc_ids = random.Random(0).sample(range(-50, 5000), len(texts) - 1)
    return dict(zip([*doc_ids, 2**62], texts, strict=True))


def write_tables(output_dir, texts):
    """Write the documents, quality labels, benchmark and pages tables as multi-file Parquet datasets."""
    junk_texts = set(map(junk, range(2000, 2040)))
    doc_ids = pa.array(texts, pa.int64())
    long_type = pa.int64()
    string_type = pa.string()
    documents = {
        "doc_id": doc_ids,
        "text": pa.array(texts.values(), string_type),
        "lang": pa.array(
            [None if doc_id % 3 else "en" for doc_id in texts], string_type
        ),
        "source": pa.nulls(len(doc_ids), string_type),
        "n_chars": pa.nulls(len(doc_ids), long_type),
    }
    quality_labels = [
        int(text not in junk_texts) if len(text or "") > 100 else None
        for text in texts.values()
    ]
    urls, items = (URLS, BENCHMARK) if texts else ([], {})
    tables = {
        "documents": documents,
        "labels": {"doc_id": doc_ids, "quality": pa.array(quality_labels, pa.int32())},
        "benchmark": {
            "item_id": pa.array(items, long_type),
            "text": pa.array(items.values(), string_type),
        },
        "pages": {
            "page_id": pa.array(range(len(urls)), long_type),
            "url": pa.array(urls, string_type),
        },
    }
    for name, columns in tables.items():
        table = pa.table(columns)
        table_dir = Path(output_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True)
        for start in range(0, len(table) or 1, 70):
            pq.write_table(table.slice(start, 70), table_dir / f"part-{start}.parquet")
    return str(output_dir)


def make_documents_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, text string")


def collect_by_id(df, *columns):
    """Collect a dict mapping the first column, which must be unique, to a tuple of ``columns``."""
    rows = df.select(df.columns[0], *columns).collect()
    rows_by_id = {row[0]: tuple(row[1:]) for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
