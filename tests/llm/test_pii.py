import re

from nftlens.llm import pii
from tests.llm.builders import documents

# All numbers and addresses are made up for the tests.
VALUES = {
    "card": "4539 1488 0343 6467", "card2": "4539148803436467", "phone": "+1 (017) 555-7713", "phone2": "(212) 555-0199", "ssn": "123-45-6789",
    "ip": "203.0.113.77", "iso": "2021-02-28", "german": "29.02.2020", "slash": "31/12/1999", "mail": "ann.b99@mail7.example.com",
}
INVALID = ["4539148803436468", "2021-02-30", "999-45-6789", "203.0.113.277", "4.0.", "1234", "v1.2.3.4.5", "a@b", "3000-01-01"]


def luhn(number):
    digits = [int(c) for c in reversed(re.sub(r"\D", "", number))]
    return sum(d if i % 2 == 0 else (2 * d - 9 * (d > 4)) for i, d in enumerate(digits)) % 10 == 0


def shape(v):
    return re.sub(r"\d", "9", re.sub("[a-z]", "a", v))


def test_pseudonyms_keep_format_and_link(spark):
    texts = [f"Word {v}, end" for v in VALUES.values()] + [f"x {v}" for v in INVALID]
    texts += [None, "", "no numbers", " | ".join(VALUES.values()), "7" * 50_000 + " ab" * 20_000, VALUES["ip"] + "!! $$$"]
    df = documents(spark, texts).withColumn("found", pii.F.lit(1))
    out = pii.pseudonymise(df, "k1")
    assert out.columns == df.columns
    got = {r.doc_id: r.text for r in out.collect()}
    new = {}
    for i, (kind, v) in enumerate(VALUES.items()):
        new[kind] = got[i].removeprefix("Word ").removesuffix(", end")
        assert new[kind] != v, kind
        if kind != "ip":
            assert shape(new[kind]) == shape(v)
    assert luhn(new["card"]) and re.sub(r"\D", "", new["card"]) == new["card2"]
    assert all(0 <= int(p) <= 255 for p in new["ip"].split(".")) and new["phone"].startswith("+1 (")
    assert new["mail"].endswith("@mail7.example.com")
    for i, v in enumerate(INVALID, len(VALUES)):
        assert got[i] == f"x {v}"
    rest = [got[i] for i in range(len(VALUES) + len(INVALID), len(texts))]
    assert rest == [None, "", "no numbers", " | ".join(new.values()), texts[-2], new["ip"] + "!! $$$"]
    other = pii.pseudonymise(df, "k2").where("doc_id = 0").first().text
    assert other != got[0]


def test_payment_number_beside_other_digits(spark):
    card, key = VALUES["card"], "k1"
    texts = [card, f"{card} 05/27", f"{card} 124", f"2 {card}", f"{card}-05-2", "1234 5678 9012 3456 78"]
    got = {r.doc_id: r.text for r in pii.pseudonymise(documents(spark, texts), key).collect()}
    assert got[0] != card and luhn(got[0])
    assert [got[i] for i in range(1, 6)] == [t.replace(card, got[0]) for t in texts[1:]]


def test_number_permutation_is_one_to_one(spark):
    df = spark.range(21 * 13).select(pii.permuted_number(pii.F.col("id"), (21, 13), "k").alias("n"))
    assert sorted(r.n for r in df.collect()) == list(range(21 * 13))
    two = spark.range(1000).select(pii.permuted_text(pii.F.lpad(pii.F.col("id").cast("string"), 3, "0"), "k").alias("t"))
    assert two.distinct().count() == 1000
