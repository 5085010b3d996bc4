"""Empty tables, and tables with extra columns named like those the operators add."""

from pyspark.sql import functions as F

from gaugeqc.llm.bpe_automaton import token_digests
from gaugeqc.llm.chat_format import conversation_digests, format_conversations
from gaugeqc.llm.embedding_dedup import embedding_links
from gaugeqc.llm.hamming_search import binary_codes, nearest_codes
from gaugeqc.llm.language_id import identify_languages, train_models
from gaugeqc.llm.license_scan import licence_labels
from gaugeqc.llm.line_dedup import remove_repeated_lines
from gaugeqc.llm.warc_archive import archive_pages


def clash(df, *names):
    """df with more columns of the given names, all with a text that no operator should meet."""
    return df.select("*", *[F.lit("clash").alias(n) for n in names])


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_empty_tables_give_no_rows(spark, make, folder, tokenizer_dir):
    none = make(["x"], lang=["en"]).limit(0)
    vectors = spark.createDataFrame([], "vec_id long, label int, embedding array<double>")
    results = {
        "embeddings": embedding_links(vectors, folder + "/links"),
        "licences": licence_labels(none),
        "languages": identify_languages(none, train_models(none)),
        "lines": remove_repeated_lines(none, folder + "/lines"),
        "tokens": token_digests(none, f"{tokenizer_dir}/word_bpe_49k.json"),
        "pages": archive_pages(spark.createDataFrame([], "page_id long, url string, html string"), folder + "/pages"),
        "chats": conversation_digests(format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))),
    }
    assert {name: df.count() for name, df in results.items()} == dict.fromkeys(results, 0)


def test_extra_columns_with_clashing_names(spark, folder):
    vectors = spark.createDataFrame(
        [(i, 0, [1.0, i % 2 + 0.0, i / 9, -1.0]) for i in range(6)], "vec_id long, label int, embedding array<double>"
    )
    more = clash(vectors, "n_links", "component_id", "kept", "node", "component", "code", "neighbour_id", "distance", "rank", "a", "b")
    columns = ["vec_id", "n_links", "component_id", "kept"]
    assert rows(embedding_links(more, folder + "/a").select(columns)) == rows(embedding_links(vectors, folder + "/b").select(columns))
    codes, plain = binary_codes(more), binary_codes(vectors)
    found = ["vec_id", "rank", "neighbour_id", "distance"]
    assert rows(nearest_codes(codes, codes, k=2).select(found)) == rows(nearest_codes(plain, plain, k=2).select(found))

    pages = spark.createDataFrame([(1, "u", "same"), (2, "u", "same"), (3, "v", None)], "page_id long, url string, html string")
    more = clash(pages, "record_id", "payload", "payload_digest", "record_type", "refers_to", "header")
    assert rows(archive_pages(more, folder + "/c")) == rows(archive_pages(pages, folder + "/d"))

    # Made-up turns.
    turns = spark.createDataFrame([(1, 1, "user", "hi"), (1, 2, "assistant", "ok")], "conv_id long, turn long, role string, text string")
    more = clash(turns, "part", "formatted", "loss_mask", "n_turns", "position")
    assert rows(conversation_digests(format_conversations(more))) == rows(conversation_digests(format_conversations(turns)))
