import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import random_words, random_text
from wakeline.llm.frames import store
from wakeline.llm.inputs import vocabulary_path
from wakeline.llm.queries import TOKENIZER_FILE
from wakeline.llm.tokens import ID_TYPE
from wakeline.runtime import create_local_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, kept string, n_chars bigint"


def write_tables(spark, sf_dir, docs, labels):
    rows = [(doc_id, text, "mine", len(text or "")) for doc_id, text in docs]
    create_local_df(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{sf_dir}/documents.parquet"
    )
    create_local_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{sf_dir}/labels.parquet"
    )


def test_each_stage_applies_only_expected_changes(spark, tmp_path):
    footer = random_text(-1, 8)
    passage = "".join(map(str, range(1000, 1100)))
    clean = {doc_id: random_text(doc_id, 60) for doc_id in range(100, 140)} | {
        None: random_text(99, 60),
        1: random_text(98, 20_000),
    }
    low_quality = {
        doc_id: "!! ".join(random_words(doc_id, 60)).upper()
        for doc_id in range(200, 220)
    }
    low_quality |= {2: None, 3: "short"}
    with_footer = {
        4: f"{random_text(4, 60)}\n{footer}",
        5: f"{random_text(5, 60)}\n{footer}!",
        6: f"{random_text(4, 60)}\n{footer}",
    }
    near_duplicates = {
        7: random_text(7, 100),
        8: f"{random_text(7, 100)} and some more",
    }
    with_passage = {
        9: f"{random_text(9, 60)} <{passage}>",
        10: f"[{passage}] {random_text(10, 60)}",
    }
    texts = clean | low_quality | with_footer | near_duplicates | with_passage
    labels = [
        *((doc_id, 1) for doc_id in range(100, 130)),
        *((doc_id, 0) for doc_id in range(200, 215)),
    ]
    write_tables(spark, tmp_path, [*texts.items(), (100, clean[100])], labels)
    without_passage = {
        doc_id: text.replace(passage, "") for doc_id, text in with_passage.items()
    }
    expected_changes = [
        (low_quality, {}),
        ([6], {5: random_text(5, 60)}),
        ([8], {}),
        ([], without_passage),
    ]

    docs_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for (name, stage), (dropped_ids, updated_texts) in zip(
        filter_stages, expected_changes, strict=True
    ):
        docs_df = store(stage(spark, docs_df, str(tmp_path)), name)
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        } | updated_texts
        assert set(docs_df.collect()) == {
            (doc_id, text, "mine", len(text)) for doc_id, text in texts.items()
        }, name

    token_ids_by_doc = {doc_id: [] for doc_id in texts}
    for piece in (
        packing_stage(spark, docs_df, str(tmp_path)).orderBy("start").collect()
    ):
        token_ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, ID_TYPE).tolist()
    tokenizer = Tokenizer.from_file(vocabulary_path(TOKENIZER_FILE))
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    } == texts


def test_removes_repeated_passage_below_byte_threshold(spark, tmp_path):
    passage = random_text(1, 51)
    assert len(passage.encode()) < 390
    texts = {
        1: f"{random_text(2, 60)} < {passage} >",
        2: f"[ {passage} ] {random_text(3, 60)}",
        3: random_text(4, 120),
    }
    docs_df = create_local_df(
        spark,
        [(doc_id, text, "mine", len(text)) for doc_id, text in texts.items()],
        DOCUMENTS_SCHEMA,
    )

    rows = corpus_pipeline.cut_repeated_spans(spark, docs_df, str(tmp_path)).collect()

    expected_texts = {
        doc_id: text.replace(passage, "") for doc_id, text in texts.items()
    }
    assert sorted(rows) == [
        (doc_id, text, "mine", len(text)) for doc_id, text in expected_texts.items()
    ]


def test_drops_document_only_if_blank_after_passage_removal(spark, tmp_path):
    passage = random_text(1, 51)
    unique_text = random_text(2, 60)
    texts = {1: passage.replace(" ", "\n"), 2: f"{unique_text} {passage}"}
    docs_df = create_local_df(
        spark,
        [(doc_id, text, "mine", len(text)) for doc_id, text in texts.items()],
        DOCUMENTS_SCHEMA,
    )

    rows = corpus_pipeline.cut_repeated_spans(spark, docs_df, str(tmp_path)).collect()

    assert rows == [(2, f"{unique_text} ", "mine", len(unique_text) + 1)]


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert (
        corpus_pipeline.run(spark, str(tmp_path))
        .select("doc_id", "sequence_id", "ids")
        .isEmpty()
    )
