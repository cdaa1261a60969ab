"""Test the pipeline end to end on a synthetic corpus with targeted cases for each stage."""

import random
import string
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from gridprep.llm.corpus import stored
from gridprep.llm.queries import tokenizer_path
from tests.llm.corpora import (
    documents,
    replace_random_words,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import make_arrow_table, collect_sorted_rows


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    """Return the rows grouped by expected outcome, and the directory containing the input tables.

    Only the labels identify the random-number texts as low quality.
    """
    rng = random.Random(1)

    def generate_numeric_text() -> str:
        return " ".join(str(rng.randrange(10**5, 10**7)) for _ in range(100))

    clean_rows = [(i, generate_text(rng, 200)) for i in range(60)]
    passage = generate_text(rng, 100)
    rows_by_case = {
        "clean": clean_rows,
        "quality_rules": [
            (100, None),
            (101, "spam " * 50),
            (102, generate_text(rng, 200).replace(" ", "### ")),
        ],
        "quality_classifier": [(200 + i, generate_numeric_text()) for i in range(15)],
        "near_duplicates": [
            (300, clean_rows[0][1]),
            (301, replace_random_words(rng, clean_rows[1][1], 2)),
        ],
        "repeated_passages": [(400, passage)],
        "quoting": [
            (
                500 + i,
                f"{generate_text(rng, 80)}{i}{passage}{i}{generate_text(rng, 80)}",
            )
            for i in range(2)
        ],
    }
    data_dir = tmp_path_factory.mktemp("corpus")
    document_rows = [
        (doc_id, text, "en", "web", len(text or ""))
        for case_rows in rows_by_case.values()
        for doc_id, text in case_rows
    ]
    pq.write_table(
        make_arrow_table(
            document_rows,
            "doc_id long, text string, lang string, source string, n_chars long",
        ),
        data_dir / "documents.parquet",
    )
    labels = [
        *((doc_id, 1) for doc_id, _ in clean_rows[::2]),
        *((doc_id, 0) for doc_id, _ in rows_by_case["quality_classifier"][2:]),
    ]
    pq.write_table(
        make_arrow_table(labels, "doc_id long, quality int"),
        data_dir / "labels.parquet",
    )
    return rows_by_case, str(data_dir)


def test_each_stage_drops_expected_rows_and_cleans_up_only_its_own_checkpoints(
    spark, corpus, tmp_path
):
    rows_by_case, data_dir = corpus
    stored(spark.range(1))
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("output-*/_SUCCESS"))
    packed_df = corpus_pipeline.run(spark, data_dir, str(tmp_path))
    assert set(checkpoint_dir.glob("output-*/_SUCCESS")) == existing_checkpoints
    stage_outputs = [
        spark.read.parquet(str(tmp_path / name)) for name, _ in corpus_pipeline.STAGES
    ]

    remaining_ids = {
        doc_id for case_rows in rows_by_case.values() for doc_id, _ in case_rows
    }
    for (name, _), docs in zip(
        corpus_pipeline.STAGES[:-1], stage_outputs, strict=False
    ):
        remaining_ids -= {doc_id for doc_id, _ in rows_by_case[name]}
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert [row[0] for row in collect_sorted_rows(docs, "doc_id")] == sorted(
            remaining_ids
        ), name
    passage = rows_by_case["repeated_passages"][0][1]
    expected_texts = [
        (doc_id, text.replace(passage, ""))
        for doc_id, text in rows_by_case["clean"] + rows_by_case["quoting"]
    ]
    assert collect_sorted_rows(stage_outputs[3], "doc_id", "text", "n_chars") == [
        (doc_id, text, len(text)) for doc_id, text in expected_texts
    ]
    encode = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json")).encode
    assert [
        (doc_id, list(memoryview(ids).cast("I")))
        for doc_id, ids in collect_sorted_rows(packed_df, "doc_id", "ids")
    ] == [
        (doc_id, [*encode(text, add_special_tokens=False).ids, 1])
        for doc_id, text in expected_texts
    ]


@pytest.mark.parametrize(
    "stage",
    [corpus_pipeline.apply_quality_rules, corpus_pipeline.apply_quality_classifier],
)
def test_quality_filters_preserve_clean_edge_case_rows_and_columns(
    spark, corpus, stage
):
    rows = make_edge_case_rows()
    docs = documents(spark, rows)
    filtered_df = stage(spark, docs, corpus[1])
    assert filtered_df.columns == docs.columns
    actual = collect_sorted_rows(filtered_df, "doc_id", "text")
    assert all(actual.count(row) == rows.count(row) for row in rows[-7:])


def test_deduplication_and_packing_stages_handle_edge_case_rows(spark, corpus):
    rows = make_edge_case_rows()
    docs = documents(spark, rows)
    deduplicated_df = stored(corpus_pipeline.keep_one_per_group(spark, docs, corpus[1]))
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sort_rows(
        set(rows)
    )
    cleaned_df = stored(
        corpus_pipeline.cut_repeated_passages(spark, deduplicated_df, corpus[1])
    )
    assert cleaned_df.columns == [*docs.columns, "n_chars"]
    # The single-letter run consists entirely of repeated substrings, so that document is dropped.
    expected_ids = sort_rows(
        (doc_id,) for doc_id, text in set(rows) if text != "a" * 3000
    )
    assert (
        collect_sorted_rows(
            corpus_pipeline.pack_sequences(spark, cleaned_df, corpus[1]).filter(
                "piece = 0"
            ),
            "doc_id",
        )
        == expected_ids
    )


def test_removes_repeated_passages_over_fifty_words_regardless_of_byte_length(
    spark, corpus
):
    rng = random.Random(2)

    def generate_words(
        n_words: int,
        n_letters: int,
        alphabet: str = string.ascii_lowercase,
        separator: str = " ",
    ) -> str:
        return separator.join(
            "".join(rng.choices(alphabet, k=n_letters)) for _ in range(n_words)
        )

    removed_passages = [
        generate_words(51, 1),
        generate_words(51, 5),
        generate_words(51, 2, "aéñü", "\n"),
        generate_words(1, 400),
    ]
    retained_passages = [
        generate_words(50, 1),
        generate_words(50, 5),
        generate_words(50, 2, separator=" \t "),
        generate_words(1, 399),
    ]
    rows, expected = [(-1, removed_passages[0])], []
    for passage in removed_passages + retained_passages:
        for delimiter in "12":
            prefix = generate_text(rng, 40) + delimiter
            suffix = delimiter + generate_text(rng, 40)
            expected.append(
                (
                    len(rows),
                    prefix + ("" if passage in removed_passages else passage) + suffix,
                )
            )
            rows.append((len(rows), prefix + passage + suffix))
    cleaned_df = corpus_pipeline.cut_repeated_passages(
        spark, documents(spark, rows), corpus[1]
    )
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == expected


def test_all_stages_handle_empty_input(spark, corpus):
    docs = documents(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, corpus[1]))
    assert docs.collect() == []
