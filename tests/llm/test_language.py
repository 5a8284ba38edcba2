import random

from cohortscope.llm.language import fit_languages, held_out, identify, identify_documents
from pyspark.sql import functions as F


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    found = identify_documents(docs).join(docs.select("doc_id", "lang"), "doc_id")
    wrong, rejected, rows = found.where("held_out").agg(
        F.sum((F.col("lang") != F.col("lang_pred")).cast("int")), F.sum(F.col("rejected").cast("int")), F.count("*")).first()
    assert rows > 250 and wrong <= 0.01 * rows and rejected == 0


def test_other_languages_and_random_letters_are_rejected(spark, docs, data_root):
    """Texts of 20 to 3,000 words; the sentences are public ones in Polish and Finnish, the rest is made up."""
    rng = random.Random(1)
    polish = "wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw".split()
    finnish = "kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan".split()
    scripts = [(0x430, 0x44F), (0x3B1, 0x3C9), (0x4E00, 0x9FFF), (97, 123)]
    texts = []
    for n in (20, 50, 200, 1000, 3000):
        texts += [" ".join(rng.choices(words, k=n)) for words in (polish, finnish)]
        texts += [" ".join("".join(chr(rng.randrange(*s)) for _ in range(rng.randrange(2, 10))) for _ in range(n)) for s in scripts]
    corpus = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    known = fit_languages(corpus)
    assert [r.doc_id for r in identify(docs(list(enumerate(texts))), known).where("not rejected").collect()] == []
    openings = corpus.where(F.regexp_like("text", F.lit(r"^(\p{L}+ ){4}"))).select("doc_id", F.substring("text", 1, 26).alias("text"))
    assert openings.count() > 100 and identify(openings, known).where("rejected").count() == 0


def test_texts_without_letters_and_far_texts(spark, docs):
    known = spark.createDataFrame([("the cat and the dog", "en"), ("le chat et le chien", "fr"), (None, "de"), ("der", None)] * 3, "text string, lang string")
    rows = [(1, "the dog"), (2, "le chien"), (3, None), (4, ""), (5, "12 %$"), (6, "жжж ъъъ"), (7, "é"), (8, "the cat " * 50_000), (8, "the")]
    got = [(r.doc_id, r.lang_pred, r.rejected) for r in identify(docs(rows), fit_languages(known)).orderBy("doc_id").collect()]
    assert got[:5] == [(1, "en", False), (2, "fr", False), (3, "und", True), (4, "und", True), (5, "und", True)]
    assert got[6][1] != "und" and [g[1] for g in got[7:]] == ["en", "en"]


def test_every_labelled_text_counts(spark, docs):
    """One text among 3,000, made up for this test, is the only one with its words; they still belong to its language."""
    rows = [(f"the cat {i} and the dog {i % 7} " * 3, "en") for i in range(3000)] + [(f"le chien {i} et le chat", "fr") for i in range(3000)]
    known = fit_languages(spark.createDataFrame([*rows, ("zyx wvu qpo " * 9, "fr")], "text string, lang string"))
    assert [r.lang_pred for r in identify(docs([(1, "zyx wvu qpo"), (2, "le chat"), (3, "the dog")]), known).orderBy("doc_id").collect()] == ["fr", "fr", "en"]


def test_rare_lengths_have_their_own_threshold(spark):
    """Twelve long texts among 60,000 short ones, all made up for this test."""
    short = spark.range(60_000).select(F.concat(F.lit("the cat and the dog "), F.col("id") % 900).alias("text"), F.lit("en").alias("lang"))
    words = "people went home when their house under that old bridge was on fire again".split()
    long = spark.createDataFrame([(" ".join(random.Random(i).choices(words, k=400)), "en") for i in range(12)], short.schema)
    lowest = fit_languages(short.unionAll(long)).lowest
    assert lowest[6] > 0 and lowest[11] > 0 and abs(lowest[6] - lowest[11]) > 1e-4


def test_nothing_learned(docs, spark):
    none = fit_languages(spark.createDataFrame([], "text string, lang string"))
    assert [r.lang_pred for r in identify(docs([(1, "a b c")]), none).collect()] == ["und"]
    assert identify(docs([]), none).count() == 0


def test_fold_follows_the_id(spark):
    import zlib
    got = {r.id: r.h for r in spark.range(50).select("id", held_out(F.col("id")).alias("h")).collect()}
    assert got == {i: zlib.crc32(str(i).encode()) % 3 == 1 for i in range(50)}
