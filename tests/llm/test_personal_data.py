"""Searches for personal data. Every address, number and name here is made up for the test."""

import random
import re

import pytest

from lapsekit.llm.personal_data import find_personal_data, find_plain, find_spans, mask_personal_data, passes_luhn

DISGUISED = {
    "write to ann dot lee at example dot com today": ("email", "ann dot lee at example dot com"),
    "ann.lee (at) example [dot] co.uk": ("email", "ann.lee (at) example [dot] co.uk"),
    "an аnn@exаmple.com": ("email", "аnn@exаmple.com"),
    "ＡＮＮ＠ＥＸＡＭＰＬＥ．ＣＯＭ": ("email", "ＡＮＮ＠ＥＸＡＭＰＬＥ．ＣＯＭ"),
    "ann&#64;example.com": ("email", "ann&#64;example.com"),
    "ann_at_example_dot_org": ("email", "ann_at_example_dot_org"),
    "call plus four nine, one seven six five five five one two three!": ("phone", "plus four nine, one seven six five five five one two three"),
    "Ruf +49 eins sieben sechs 555 12 34": ("phone", "+49 eins sieben sechs 555 12 34"),
    "++ +1 2OO 555 O1 23": ("phone", "+1 2OO 555 O1 23"),
    "from one nine two dot one six eight dot one dot five": ("ip", "one nine two dot one six eight dot one dot five"),
    "card ٤٥٣٩ ١٤٨٨ ٠٣٤٣ ٦٤٦٧": ("card", "٤٥٣٩ ١٤٨٨ ٠٣٤٣ ٦٤٦٧"),
    "card 4539​148803436​467 it is": ("card", "4539​148803436​467"),
}


@pytest.mark.parametrize("text", DISGUISED)
def test_disguised_data_is_mapped_back(text):
    spans = find_spans(text)
    assert (spans[-1]["kind"], text[spans[-1]["start"] : spans[-1]["end"]]) == DISGUISED[text]


@pytest.mark.parametrize("text", ["look at the dot com bubble", "at noon. At last one two three", "un deux trois", "meet me at the station dot", "Привет, как дела", "1.2.3.999"])
def test_ordinary_prose_stays(text):
    assert find_spans(text) == []


def test_plain_data_as_the_patterns_define_it():
    patterns = [
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
    ]
    fits = [
        lambda x: True, lambda x: all(int(part) <= 255 for part in x.split(".")),
        lambda x: 12 <= len(re.sub("[^0-9]", "", x)) <= 19 and passes_luhn(re.sub("[^0-9]", "", x)), lambda x: 9 <= len(re.sub("[^0-9]", "", x)) <= 15,
    ]
    rnd = random.Random(4)
    for _ in range(20_000):
        text = "".join(rnd.choices("ab1234567890  ..--@@++()", k=60))
        assert find_plain(text) == {(*x.span(), k) for k in range(4) for x in re.finditer(patterns[k], text) if fits[k](x.group())}
    assert passes_luhn("4539148803436467") and not passes_luhn("4539148803436468")


def test_very_long_texts_take_time_in_proportion():
    for piece in ("a", "1", "1.", "+", "@", "1 ", "one ", "at ", " ", "a@"):
        find_spans(piece * 200_000)


def test_every_text_of_a_table_is_searched_for_disguises(spark):
    texts = ["ann@example[dot]com", "ann@example&#46;com", "ann@example%2ecom", "from 10.20.30(dot)40", "ann@example .com"]
    found = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {texts[x["doc_id"]]: (x["spans"][-1]["start"], x["spans"][-1]["end"]) for x in found if x["spans"]} == {
        x: (5 if x.startswith("from") else 0, len(x)) for x in texts
    }


def test_whole_tables(spark):
    texts = [*DISGUISED, None, "", "a@b.co and a@b.co", "a@b.co and a@b.co"]
    docs = spark.createDataFrame([(i if i else None, x, "x") for i, x in enumerate(texts)], "doc_id long, text string, spans string")
    found = {x["doc_id"]: [y.asDict() for y in x["spans"]] for x in find_personal_data(docs).collect()}
    assert found == {i if i else None: find_spans(x or "") for i, x in enumerate(texts)}
    masked = mask_personal_data(docs)
    assert masked.columns == docs.columns and masked.count() == len(texts)
    assert masked.where("doc_id = 1").first()["text"] == "<email>" and masked.where("text is null").count() == 1
    assert masked.where("text = '<email> and <email>'").count() == 2
    assert find_personal_data(docs.limit(0)).count() == 0
