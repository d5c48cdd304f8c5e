"""All operations on empty tables, and the pipeline from end to end."""

import os

import corpus_pipeline
from wildedge.llm import language, licences, mixing, neardup, neighbours, packing, quality, quotes, warc, wordpiece

FILES = os.environ["TOKENIZER_DIR"]
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], DOCS)
    results = [mixing.mix(docs), mixing.mixed(docs), neardup.near_duplicates(docs), neardup.first_of_each(docs),
               language.identify(docs), language.in_known_language(docs), quality.judge(docs), quality.good_documents(docs),
               licences.find_licences(docs), wordpiece.count_tokens(docs, f"{FILES}/piece_bpe_32k.model"),
               packing.pack(docs, f"{FILES}/word_bpe_49k.json"),
               neighbours.every_nth_neighbours(spark.createDataFrame([], "vec_id long, embedding array<float>")),
               warc.archive_pages(spark.createDataFrame([], "page_id long, url string, html string")),
               quotes.thread(spark.createDataFrame([], "message_id long, role string, text string"))]
    assert [r.count() for r in results] == [0] * len(results)


def test_pipeline_keeps_columns_and_packs_what_is_left(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns
        docs = after
        sizes.append(docs.count())
    assert sizes[0] >= sizes[1] >= sizes[2] > sizes[3] > 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == {
        r["doc_id"] for r in docs.select("doc_id").distinct().collect()}
