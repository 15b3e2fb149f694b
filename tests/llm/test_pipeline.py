"""The stages that prepare documents for training, each on documents made up for it."""

import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from wellpanel.llm.queries import tokenizer_file

#: Columns with the names of what the stages compute, which have to come back as given.
SCHEMA = "doc_id long, text string, lang string, source string, n_words string, score string, Kept string, group string, ids string"
RNG = random.Random(6)


def prose(n: int) -> str:
    return " ".join("".join(RNG.choice("abcdefghij") for _ in range(RNG.randint(3, 7))) for _ in range(n))


@pytest.fixture()
def given(spark, tmp_dir):
    """Documents as a table, and a folder with the labels and the benchmark items beside it."""

    def make(texts: list, labels=(), items=()):
        spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.mode("overwrite").parquet(f"{tmp_dir}/labels.parquet")
        spark.createDataFrame(list(items), "item_id string, text string").write.mode("overwrite").parquet(f"{tmp_dir}/benchmark.parquet")
        rows = [(i, text, "en", f"host{i % 2}", "a", "b", "c", "d", "e") for i, text in enumerate(texts)]
        rows.append(rows[0])
        return spark.createDataFrame(rows, SCHEMA), tmp_dir, rows

    return make


def kept(stage, spark, docs, folder, rows) -> list[int]:
    found = stage(spark, docs, folder)
    assert found.columns == docs.columns
    assert {tuple(r) for r in found.collect()} <= set(rows)
    assert stage(spark, docs.where("false"), folder).count() == 0
    return sorted(r.doc_id for r in found.collect())


def test_toxic_documents_go(spark, given):
    insult = lambda: prose(10) + " you utter fool and idiot " + prose(10)
    texts = [insult() if i % 3 == 0 else prose(25) for i in range(150)]
    docs, folder, rows = given([*texts, None, ""], [(i, 1, int(i % 3 == 0)) for i in range(120)])
    left = kept(corpus_pipeline.drop_toxic, spark, docs, folder, rows)
    toxic = [i for i in left if i < 150 and i % 3 == 0]
    assert len(toxic) <= 10 and len(left) - len(toxic) >= 97 and {150, 151} <= set(left)


def test_poor_documents_go(spark, given):
    docs, folder, rows = given([*(prose(30) for _ in range(20)), prose(5), "again and again we say the same thing " * 9, None, ""])
    assert kept(corpus_pipeline.drop_low_quality, spark, docs, folder, rows) == [0, *range(20)]


def test_one_of_each_group_stays(spark, given):
    text = prose(200)
    docs, folder, rows = given([text, prose(200), text, text.upper(), None, "", prose(200)])
    assert kept(corpus_pipeline.keep_one_of_each_group, spark, docs, folder, rows) == [0, 1, 4, 6]


def test_copies_of_the_benchmark_go(spark, given):
    item = prose(14)
    texts = [prose(40), f"{prose(20)} {item} {prose(5)}", f"{prose(20)} {' '.join(item.split()[2:12])}", " ".join(item.split()[:9]), "Paris " * 20, None, ""]
    docs, folder, rows = given(texts, items=[("a", item), ("b", "Paris"), ("c", None), ("d", "")])
    assert kept(corpus_pipeline.drop_contaminated, spark, docs, folder, rows) == [0, 0, 3, 4, 5, 6]


def test_documents_are_encoded(spark, given):
    docs, folder, _ = given([prose(10), None, "", "Ünïcode  \n text"])
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    found = corpus_pipeline.encode(spark, docs, folder)
    assert found.columns == [*docs.columns[:-1], "ids", "n_tokens"]
    for r in found.collect():
        assert r.ids == tokenizer.encode(r.text or "", add_special_tokens=False).ids and r.n_tokens == len(r.ids)
