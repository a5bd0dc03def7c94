"""End-to-end pipeline tests on a corpus seeded with low-quality text, duplicates and synthetic PII."""

import zlib

from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, replace_random_words, prose
from tierline.frames import create_local_df, materialize
from tierline.llm.tokens import pack_token_ids, resolve_tokenizer_path


def write_tables(spark, folder, docs, labels):
    docs.write.parquet(f"{folder}/documents.parquet")
    create_local_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = {doc_id: prose(doc_id, 60 + 5 * doc_id) for doc_id in range(80)}
    clean[80] = prose(80, 20_000)
    low_quality = {
        100 + i: prose(100 + i).upper().replace(" ", "!! ") for i in range(30)
    }
    short = {200 + i: text for i, text in enumerate([prose(200, 45), *EDGE_CASE_TEXTS])}
    duplicates = {300: clean[5], 301: replace_random_words(clean[70], 2, 0)}
    with_pii = {400: prose(400).replace(". ", " someone@mail.test ", 1)}
    input_df = documents(
        spark,
        [
            *(clean | low_quality | short | duplicates | with_pii).items(),
            (7, clean[7]),
            (None, prose(500)),
        ],
    )
    write_tables(
        spark,
        tmp_path,
        input_df,
        [*((n, 1) for n in [*clean, 200]), *((n, 0) for n in list(low_quality)[:20])],
    )

    outputs, docs = {}, input_df
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, str(tmp_path))).rows
        if name != "packing":
            assert docs.dtypes == input_df.dtypes
            outputs[name] = [(row.doc_id, row.text) for row in docs.collect()]
    valid_ids = {*clean, *with_pii, None}
    assert (
        valid_ids | {200, *duplicates}
        <= dict(outputs["quality_classifier"]).keys()
        <= valid_ids | {*short, *duplicates}
    )
    assert dict(outputs["quality_rules"]).keys() == valid_ids | duplicates.keys()
    assert dict(outputs["near_dedup"]).keys() == valid_ids and len(
        outputs["near_dedup"]
    ) == len(valid_ids)
    expected_texts = clean | {
        400: with_pii[400].replace("someone@mail.test", "[EMAIL]"),
        None: prose(500),
    }
    assert dict(outputs["pii"]) == expected_texts

    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path("word_bpe_49k.json")))
    chunks = docs.collect()
    token_ids = {
        doc_id: [*tokenizer.encode(text).ids, 2]
        for doc_id, text in expected_texts.items()
    }
    assert sum(chunk.length for chunk in chunks) == sum(map(len, token_ids.values()))
    for chunk in chunks:
        assert chunk.ids_crc32 == zlib.crc32(
            pack_token_ids(
                *token_ids[chunk.doc_id][chunk.start : chunk.start + chunk.length]
            )
        )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    write_tables(spark, tmp_path, documents(spark, []), [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
