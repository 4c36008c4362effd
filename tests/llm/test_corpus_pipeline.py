"""End-to-end test of the pipeline from raw documents to token ids."""

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from ledgerloom.llm.queries import PIECE_MODEL, resolve_tokenizer_path
from tests.llm.corpora import (
    BENCHMARK,
    collect_by_id,
    junk,
    generate_prose,
    replace_random_words,
    write_tables,
)


@pytest.mark.usefixtures("lose_executors")
def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    footer = "All rights reserved by Nobody"
    clean_texts = {
        doc_id: generate_prose(doc_id, 100 + doc_id) for doc_id in range(100)
    }
    clean_texts |= {
        100: f"{generate_prose(100, 90)}\n{footer}",
        101: generate_prose(101, 60_000),
    }
    rejected_texts = [
        clean_texts[1],
        replace_random_words(clean_texts[99], 0, 2),
        f"{generate_prose(200, 90)} {BENCHMARK[5]}",
        *map(junk, range(2000, 2040)),
    ]
    texts = (
        clean_texts
        | {102: f"{generate_prose(102, 90)}\n{footer}"}
        | dict(enumerate(rejected_texts, 200))
    )

    reference_tokenizer = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(PIECE_MODEL)
    )
    expected = {
        doc_id: (
            len(text),
            np.array(
                reference_tokenizer.encode(text, add_bos=True, add_eos=True), "<u4"
            ).tobytes(),
            True,
        )
        for doc_id, text in (clean_texts | {102: generate_prose(102, 90)}).items()
    }
    assert (
        collect_by_id(
            corpus_pipeline.run(spark, write_tables(tmp_path, texts)),
            "n_chars",
            "ids",
            "round_trips",
        )
        == expected
    )
