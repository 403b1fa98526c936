import re

from pyspark.sql import functions as F

from optlake.llm.personal_data import find_personal_data, sanitised

# Plain patterns; the personal data below is made up for the tests.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXTS = [
    "mail a.b+c@x-y.example.com_d@e.example.org, 1.2.3.4.5.6.7.8 and 999.1.1.1 or 010.0.0.255", "@a.b a@b a@.b a@b.c@d.e",
    "\U0001F600 4111 1111 1111 1111 and 4111-1111-1111-1112, 0000000000000", "+1 (499) 555-6503 +44 20 7946 0958. +1+12345678901",
    "7" * 5000, "a" * 5000 + "@b.cd", "1.2.3.4" * 40, "x@y" + ".z" * 3000, "+" * 3000, "1 " * 3000, "call +1(2)3 4567890-"]


def luhn(digits):
    odd, even = digits[::-1][::2], digits[::-1][1::2]
    return (sum(map(int, odd)) + sum(sum(map(int, str(2 * int(d)))) for d in even)) % 10 == 0


def plain(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else 0,
                    "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                out.append((kind, m.start(), m.end(), m[0]))
    return out


def test_entities_equal_a_plain_search(spark, odd_docs, no_docs):
    docs = odd_docs.select("doc_id", "text").union(
        spark.createDataFrame([(100 + k, t) for k, t in enumerate(TEXTS)], "doc_id long, text string"))
    got = find_personal_data(docs).collect()
    want = [(r.doc_id, plain(r.text)) for r in docs.collect()]
    assert sorted(repr((r.doc_id, [tuple(e) for e in r.entities])) for r in got) == sorted(map(repr, want))
    assert find_personal_data(no_docs).count() == 0


def test_words_that_give_an_entity_away(spark):
    fill = [(k, f"plain words without anything private number{k} the and") for k in range(60)]
    told = [(100 + k, f"the {x} Quimbly wrote from q@mail.example.com and {x}") for k, x in enumerate(["red", "blue", "green"])]
    copies = [(200 + k, "unusual Zanzibar address z@mail.example.com") for k in range(3)]
    docs = spark.createDataFrame(fill + told + copies, "doc_id long, text string")
    got = find_personal_data(docs).join(docs, "doc_id").select(
        "doc_id", sanitised(F.col("text"), F.col("entities"), F.col("terms")).alias("clean")).collect()
    clean = {r.doc_id: r.clean for r in got}
    assert clean[100] == "the red    <email> and red"
    assert clean[200] == "unusual Zanzibar address <email>"
    assert clean[0] == fill[0][1]


def terms_of(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: {texts[r.doc_id][t.start:t.end] for t in r.terms} for r in find_personal_data(docs).collect()}


# Names and addresses are made up for the tests.
FILL = [f"plain words without anything private number{k} the and" for k in range(60)]


def test_copies_do_not_hide_disclosing_words(spark):
    told = ["Quimbly has q@mail.example.com today", "ask Quimbly or q@mail.example.com"]
    found = terms_of(spark, told + told[:1] * 300 + FILL)
    assert all(found[k] == {"Quimbly"} for k in range(302))


def test_words_far_from_an_entity_give_it_away(spark):
    told = [f"Dear Quimbly, {x * 200}the and q@mail.example.com" for x in ("red ", "blue ")]
    assert [terms_of(spark, told + FILL)[k] for k in (0, 1)] == [{"Dear", "Quimbly"}] * 2


def test_a_word_beside_each_mention_in_one_text_gives_it_away(spark):
    told = f"Quimbly q@mail.example.com {'red ' * 40} Quimbly q@mail.example.com {'blue ' * 40}"
    assert "Quimbly" in terms_of(spark, [told, *FILL])[0]


def test_an_entity_in_every_text_has_nothing_to_give_away(spark):
    assert terms_of(spark, ["Quimbly q@mail.example.com", "Quimbly or q@mail.example.com"]) == {0: set(), 1: set()}
