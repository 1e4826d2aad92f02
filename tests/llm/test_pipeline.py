"""The pipeline from end to end, on planted cases. The insults and addresses are made up for the tests."""

from collections import Counter

import pytest

import corpus_pipeline
from hoptrail.llm.tables import read_corpus
from tests.llm.support import prose, with_conflicting_columns, split_words, write_corpus
from tests.support import collect_sorted_rows


def test_each_stage_produces_expected_output(spark, tmp_path):
    texts = {
        doc_id: prose(doc_id) + " idiot" * (doc_id % 5 == 0) for doc_id in range(150)
    }
    labels = [(doc_id, 1, int(doc_id % 5 == 0)) for doc_id in texts]
    texts |= {
        200: f"{prose(200)} 1d10t",
        201: texts[1],
        202: f"{texts[2]} more",
        203: f"{prose(203)} ann@example.com",
    }
    texts |= {204: None, 205: "", None: prose(206), 207: prose(207, 3000)}
    rows = [
        (doc_id, text, None, ["a", "b", None][(doc_id or 0) % 3], None)
        for doc_id, text in texts.items()
    ]
    data_dir = write_corpus(spark, tmp_path, documents=[*rows, rows[3]], labels=labels)

    docs_df, stage_outputs = read_corpus(spark, data_dir, "documents"), {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == corpus_pipeline.DOCUMENT_COLUMNS
        stage(
            spark,
            with_conflicting_columns(docs_df, "score", "size", "spans", "length"),
            data_dir,
        ).write.parquet(f"{data_dir}/{name}")
        docs_df = stage_outputs[name] = spark.read.parquet(f"{data_dir}/{name}")

    def count_doc_ids(stage_name):
        return Counter(
            doc_id
            for (doc_id,) in collect_sorted_rows(stage_outputs[stage_name], "doc_id")
        )

    non_toxic_ids = texts.keys() - {200, *range(0, 150, 5)}
    assert count_doc_ids("toxicity") == Counter([*non_toxic_ids, 3])
    assert count_doc_ids("near_duplicates") == Counter(non_toxic_ids - {201, 202})
    redacted_texts = dict(
        collect_sorted_rows(stage_outputs["personal_data"], "doc_id", "text")
    )
    assert redacted_texts == {
        doc_id: texts[doc_id] for doc_id in count_doc_ids("near_duplicates")
    } | {203: f"{prose(203)} [EMAIL]"}

    word_counts = Counter()
    for doc_id, source, text, n_chars in collect_sorted_rows(
        stage_outputs["mixing"], "doc_id", "source", "text", "n_chars"
    ):
        assert text == redacted_texts[doc_id] and n_chars == len(text)
        word_counts[source] += len(split_words(text))
    assert word_counts[None] / word_counts["b"] == pytest.approx(3 / 2, rel=0.05)
    assert Counter(
        doc_id
        for (doc_id,) in collect_sorted_rows(docs_df.filter("piece = 0"), "doc_id")
    ) == count_doc_ids("mixing")


def test_empty_corpus(spark, tmp_path):
    result_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, documents=[], labels=[])
    )
    assert result_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids",
        "sequence_id",
        "offset",
        "ids_crc32",
    ]
    assert result_df.count() == 0
