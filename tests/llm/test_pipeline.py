import random
from collections import Counter

import corpus_pipeline
from tallymill.llm import corpus, mixing
from tallymill.llm.corpus import SCHEMAS
from tallymill.llm.queries import SOURCE_WEIGHTS
from tallymill.session import override_conf
from tallymill.sources.folders import Location
from tallymill.workspace import get_workspace_root, persist_as_table
from tests.llm.corpora import apply_random_edits, random_words, table


def test_each_stage_takes_effect_above_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr(corpus, "_BROADCAST_ROWS", -1)
    rng = random.Random(1)
    clean_docs = [random_words(rng, 200) for _ in range(29)] + [random_words(rng, 6000)]
    rows = [
        (i, " ".join(words), "xx", "rare" if i < 2 else None, None)
        for i, words in enumerate(clean_docs)
    ]
    rows += [
        *[
            (30, None, None, None, None),
            (31, "", "xx", "rare", 0),
            (32, "123 456", "xx", "rare", 7),
        ],
        *[
            (33, rows[5][1].upper(), None, "rare", 0),
            rows[6],
            (None, rows[7][1], "xx", None, 0),
        ],
        (34, " ".join(apply_random_edits(rng, clean_docs[8], 2)), "xx", "rare", 0),
    ]
    documents_df = stage_df = table(spark, rows, SCHEMAS["documents"])
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert stage_df.columns == documents_df.columns
        stage_df = persist_as_table(stage(spark, stage_df, ""))
        results[name] = stage_df.collect()

    id_counts = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in results.items()
    }
    assert id_counts["language_id"] == Counter([*range(30), 33, 6, None, 34])
    assert id_counts["exact_dedup"] == Counter([*range(30), 34])
    assert id_counts["jaccard_join"] == Counter(range(30))
    assert (
        id_counts["mixing"][0] == id_counts["mixing"][1] == 3
        and max(id_counts["mixing"][i] for i in range(2, 30)) == 1
    )
    assert (
        Counter(row.doc_id for row in results["packing"] if row.start == 0)
        == id_counts["mixing"]
    )
    assert max(row.length for row in results["packing"]) == 4096


def test_sequences_follow_mixing_schedule(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(random_words(rng, 100)), "aaaabc"[i % 6]) for i in range(240)]
    documents_df = table(spark, rows, "doc_id bigint, text string, source string")
    first_chunks_df = (
        mixing.mix_sources(documents_df, SOURCE_WEIGHTS)
        .pieces.filter("start = 0")
        .orderBy("slot", "offset")
    )
    scheduled_ids = [chunk.doc_id for chunk in first_chunks_df.collect()]
    assert max(Counter(scheduled_ids).values()) == 3

    # Disable partition coalescing to write several files of unequal size, which Spark reads back largest first.
    with override_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        mixed_df = corpus_pipeline.mix_sources(spark, documents_df, "")
        assert [row.doc_id for row in mixed_df.collect()] == scheduled_ids
        for df in (mixed_df, persist_as_table(mixed_df)):
            sequences = (
                corpus_pipeline.pack_sequences(spark, df, "")
                .orderBy("sequence_id")
                .collect()
            )
            assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
            assert Counter(
                row.doc_id for row in sequences if row.start == 0
            ) == Counter(scheduled_ids)
            for length in {row.length for row in sequences}:
                bucket = [row.doc_id for row in sequences if row.length == length]
                assert bucket == [
                    doc_id for doc_id in scheduled_ids if doc_id in bucket
                ]


def test_intermediate_tables_are_cleaned_up_between_stages(
    spark, tmp_path, monkeypatch
):
    def list_tables():
        return {
            name
            for name in Location(spark, get_workspace_root(spark)).visible_names()
            if name.startswith("table-")
        }

    def copy_stage(_spark, df, _data_dir):
        table_counts.append(len(list_tables() - initial_tables))
        return persist_as_table(df)

    initial_tables, table_counts = list_tables(), []
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("copy", copy_stage)] * 3)
    table(spark, [(1, "one")]).write.parquet(str(tmp_path / "documents.parquet"))
    assert [
        row.text for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    ] == ["one"]
    assert table_counts == [0, 1, 1] and len(list_tables() - initial_tables) == 1
    assert corpus.load(spark, str(tmp_path), "documents").count() == 1


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    table(spark, [], SCHEMAS["documents"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
