import os

import pytest

from nftlens.llm import queries, toxicity
from tests.llm.builders import documents


def features(text, lexicon=None):
    return dict(zip(toxicity.KINDS, toxicity.Matcher(lexicon or {"fool$": 2.0, "zork": 1.0}).features(text)))


@pytest.mark.parametrize("text,kind", [("a fool here", "I"), ("you fool", "A"), ("he is not a fool", "D"), ("Ann said: ok. zorkish", "I"),
                                       ("Ann said what a fool", "Q"), ("i will hurt you", "K")])
def test_clauses_have_one_kind(text, kind):
    assert [k for k, v in features(text).items() if v] == [kind]


def test_no_match_is_zero():
    assert not any(features("nothing, said you. not hurt foolish").values())
    assert not any(features(None).values())


def test_composition_equals_running_in_turn():
    a = toxicity.Transducer({(0, "I"): (1, "A"), (1, "o"): (0, "o")})
    b = toxicity.Transducer({(0, "A"): (1, "Q"), (1, "A"): (0, "K")})
    both, s, t, u = a.then(b), 0, 0, 0
    for symbol in "IoIIoIoooI":
        s, middle = a.step(s, symbol)
        t, want = b.step(t, middle)
        u, got = both.step(u, symbol)
        assert got == want


def test_odd_rows_and_no_labels(spark):
    docs = documents(spark, [None, "", "fine words", "you idiot", "x " * 30_000], [None, 1, 2, 3, 3]).withColumn("score", toxicity.F.lit("s"))
    labels = spark.createDataFrame([(None, 1), (9, 1), (2, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns
    assert sorted(len(r.text or "") for r in kept.collect()) == [0, 0, 10, 60_000]
    assert toxicity.drop_toxic(docs.where("false"), model).count() == 0


def test_held_out_accuracy(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    labels = queries.read_table(spark, root, "labels")
    rows = queries.toxicity_scores(spark, root).where("held_out").join(labels, "doc_id").select("score", "predicted", "toxic").collect()
    good, bad = ([r for r in rows if r.toxic == t] for t in (1, 0))
    auc = sum((g.score > b.score) + 0.5 * (g.score == b.score) for g in good for b in bad) / len(good) / len(bad)
    recall, false = sum(r.predicted for r in good) / len(good), sum(r.predicted for r in bad) / len(bad)
    print("auc", auc, "recall", recall, "false alarms", false)
    assert auc > 0.93 and recall > 0.85 and false < 0.03
