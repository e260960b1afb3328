"""Payload extraction on hand-built requests of every format, good and bad."""

from pyspark.sql import functions as F

from conftest import line, log_frame
from skysentry.operators import requests as req
from skysentry.operators.extraction import (bookings_in_format, extract_bookings,
                                            extract_searches, json_attributes, searches_in_format)
from skysentry.sources.rules import ClassifyRule, ParseRule

SEARCH_SEL = {"dep_city": "depCity", "arr_city": "arrCity", "flight_date": "", "adult_num": "",
              "child_num": "", "infant_num": "", "country": "", "travel_type": "travelType"}
JSON_SEL = {"dep_city": "$.dep", "arr_city": "$.arr", "adult_num": "$.n", "travel_type": ""}
XML_SEL = {"dep_city": "/page/DEP", "arr_city": "/page/ARR", "travel_type": "/page/SEGTYPE"}
BOOK_SEL = {"user_id": "$.userId", "guest_id": "$.mobile", "contact_phone": "$.contact.phone",
            "passenger_name": "$.ps[*].given", "family_name": "$.ps[*].family",
            "id_number": "$.ps[*].id", "dep_city": "$.segs[*].dep"}
XBOOK_SEL = {"contact_name": "/page/C", "contact_phone": "/page/P",
             "flight_no": "/page/S/F/text()", "id_number": "/page/X/I/text()"}


def rule(id, bt, pattern, method="POST", ft=0, prio=1, form_field="", sel=None, **flags):
    base = dict(is_normal_get=False, is_normal_form=False, is_application_json=False,
                is_text_xml=False, is_json=False, is_xml=False)
    base.update(flags)
    return ParseRule(id, ft, bt, pattern, method, form_field, selectors=sel or {}, priority=prio, **base)


RULES = req.RequestRules(
    classify=[ClassifyRule(1, "/s/.*", 0, 0), ClassifyRule(2, "/b/.*", 1, 1)],
    parse=[rule("get", 0, "/s/get.*", "GET", sel=SEARCH_SEL, is_normal_get=True),
           rule("form", 0, "/s/form", sel=SEARCH_SEL, ft=1, is_normal_form=True),
           rule("fj", 0, "/s/fj", form_field="q", sel=JSON_SEL, is_json=True),
           rule("json", 0, "/s/json", sel=JSON_SEL, is_application_json=True, is_json=True),
           rule("xml", 0, "/s/xml", sel=XML_SEL, is_text_xml=True, is_xml=True),
           rule("bjson", 1, "/b/json", sel=BOOK_SEL, is_application_json=True, is_json=True),
           rule("bfj", 1, "/b/fj", form_field="o", sel=BOOK_SEL, is_json=True, ft=1),
           rule("bxml", 1, "/b/xml", sel=XBOOK_SEL, is_text_xml=True, is_xml=True)])


def analysed(spark, rows):
    log = log_frame(spark, [(i + 1, "2026-03-02 00:00:00", v) for i, v in enumerate(rows)])
    return req.analysed_lines(req.request_fields(log), RULES)


def test_search_formats(spark):
    rows = [
        line(request="/s/get?depCity=CAN&depCity=PEK=X&arrCity=&travelType=1"),
        line(request="/s/form", method="post", body="depCity=a+b%E4%B8%AD&arrCity=SHA&travelType=RT"),
        line(request="/s/form", method="POST", body="depCity=%zz&arrCity=SHA"),
        line(method="POST", request="/s/fj", body="q=%7B%22dep%22%3A%22WUH%22%2C%22n%22%3A2%7D&x=1"),
        line(method="POST", request="/s/json", content_type="Application/JSON", body='{"dep":"CTU","arr":null}'),
        line(method="POST", request="/s/json", content_type="application/json; charset=UTF-8", body='{"dep":"X"}'),
        line(method="POST", request="/s/json", content_type="application/json", body='{"dep":'),
        line(method="POST", request="/s/xml", content_type="text/xml", body="<?xml version='1.0'?><page><DEP> KMG </DEP><SEGTYPE>R</SEGTYPE></page>"),
        line(method="POST", request="/s/xml", content_type="text/xml", body="<page><DEP>KMG</page>"),
        line(request="/s/none", referrer="/?d=2026-03-01&r=2026-03-05"),
    ]
    a = analysed(spark, rows)
    get = {r["seq"]: r for r in searches_in_format(a, RULES.parse, "get").collect()}
    assert get[1]["dep_city"] == "PEK" and get[1]["arr_city"] == "" and get[1]["travel_type"] == 1
    form = {r["seq"]: r for r in searches_in_format(a, RULES.parse, "form").collect()}
    assert form[2]["dep_city"] == "a b中" and form[2]["travel_type"] == -1 and not form[2]["parse_error"]
    assert form[3]["parse_error"] and form[3]["arr_city"] == "" and form[3]["is_empty"]
    fj = {r["seq"]: r for r in searches_in_format(a, RULES.parse, "form_json").collect()}
    assert fj[4]["dep_city"] == "WUH" and fj[4]["adult_num"] == "2"
    js = {r["seq"]: r for r in searches_in_format(a, RULES.parse, "json").collect()}
    assert set(js) == {5, 7} and js[5]["dep_city"] == "CTU" and js[5]["arr_city"] == ""
    assert js[7]["parse_error"]
    xml = {r["seq"]: r for r in searches_in_format(a, RULES.parse, "xml").collect()}
    assert xml[8]["dep_city"] == "KMG" and xml[8]["travel_type"] == 1 and xml[9]["parse_error"]
    all_s = {r["seq"]: r for r in extract_searches(a, RULES.parse).collect()}
    assert len(all_s) == 10
    assert all_s[10]["is_empty"] and not all_s[10]["parse_error"] and all_s[10]["travel_type"] == 1
    assert all_s[2]["flight_type"] == 1 and all_s[6]["is_empty"]


def test_booking_formats(spark):
    body = ('{"userId":"U1","mobile":"13800000000","contact":{"phone":"13900000000"},'
            '"ps":[{"given":"A","family":"F","id":"110101199001011234"},{"given":"B","family":"G","id":""}],'
            '"segs":[{"dep":"CAN"}]}')
    rows = [
        line(method="POST", request="/b/json", content_type="application/json", body=body),
        line(method="POST", request="/b/json", content_type="application/json", body=body.replace('"', "\\x22")),
        line(method="POST", request="/b/fj", body="o=" + "%5B" + body.replace('"', "%22").replace("{", "%7B")
             .replace("}", "%7D") + "%5D"),
        line(method="POST", request="/b/xml", content_type="TEXT/XML",
             body="<page><C>WANG|6</C><P>13800000000/020</P><S><F>KJ1</F></S><S><F>KJ2</F></S></page>"),
        line(method="POST", request="/b/xml", content_type="text/xml", body="<page><C>x</C>"),
        line(method="POST", request="/b/other", content_type="application/json", body="{}"),
    ]
    a = analysed(spark, rows)
    js = {r["seq"]: r for r in bookings_in_format(a, RULES.parse, "json").collect()}
    assert js[1]["passenger_name"] == ["FA", "GB"] and js[1]["dep_city"] == ["CAN"]
    assert js[2]["passenger_name"] == ["FA", "GB"] and not js[2]["parse_error"]
    fj = {r["seq"]: r for r in bookings_in_format(a, RULES.parse, "form_json").collect()}
    assert fj[3]["user_id"] == "U1" and fj[3]["id_number"] == ["110101199001011234", ""]
    xml = {r["seq"]: r for r in bookings_in_format(a, RULES.parse, "xml").collect()}
    assert xml[4]["contact_name"] == "WANG" and xml[4]["contact_phone"] == "13800000000"
    assert xml[4]["flight_no"] == ["KJ1", "KJ2"] and xml[5]["parse_error"]
    out = {r["seq"]: r for r in extract_bookings(a, RULES.parse).collect()}
    assert out[1]["guest_id"] == "5DAAD257487F1B493114181A22E37EB5"
    assert out[1]["id_number"][1] == "" and len(out[1]["id_number"][0]) == 32
    assert out[3]["flight_type"] == 1 and out[6]["is_empty"] and not out[6]["parse_error"]


def test_segment_trip_types(spark):
    from skysentry.operators.extraction import trip_type_from_xml
    bodies = ["<page><SEGTYPE>S</SEGTYPE></page>", "<page><A><SEGTYPE> R </SEGTYPE></A></page>",
              "<page><SEGTYPE>M</SEGTYPE></page>", "<SEGTYPE>S</SEGTYPE>", "<page><SEGTYPE>S</page>"]
    log = log_frame(spark, [(i + 1, "2026-03-02 00:00:00", line(body=b)) for i, b in enumerate(bodies)])
    got = {r["seq"]: r["travel_type"] for r in trip_type_from_xml(log).collect()}
    assert got == {1: 0, 2: 1, 3: -1, 4: -1, 5: -1}


def test_quoted_phone_in_form_json_is_hashed_once(spark):
    from skysentry.operators.enrich import structure_requests
    # Made-up booking: the contact phone sits right after an encoded quote (%22).
    body = ("o=%5B%7B%22mobile%22%3A%2213800000000%22%2C%22contact%22%3A%7B%22phone%22%3A"
            "%2213800000000%22%7D%7D%5D")
    a = analysed(spark, [line(method="POST", request="/b/fj", body=body,
                              referrer="/r?tel=13800000000")])
    known = spark.createDataFrame([("10.0.0.9",)], "ip string")
    row = structure_requests(a, RULES.parse, known).first()
    assert row["booking"]["contact_phone"] == "5DAAD257487F1B493114181A22E37EB5"
    assert row["booking"]["guest_id"] == "5DAAD257487F1B493114181A22E37EB5"
    text = " ".join(str(v) for v in row.asDict(recursive=True).values())
    assert "13800000000" not in text


def test_json_values_stay_as_written(spark):
    from skysentry.functions import payload
    # Made-up body with numbers in several notations, nulls and digits inside strings.
    body = '{"n": 1.50, "e":1e3, "t":true, "z":null, "s":"a \\"1.50\\" null", "o":{"k":2.0,"x":[null,"1"]}, "p":[{"q":"a"},{"q":null},{"q":3.10}], "one":[{"q":"b"}]}'
    df = spark.createDataFrame([(body,)], "body string")
    marked = payload.marked_json(F.col("body"))
    row = df.select(
        *[payload.json_scalar(marked, f"$.{k}").alias(k) for k in "netzs"],
        *[payload.json_text_or_number(marked, f"$.{k}").alias("b" + k) for k in "ntso"],
        payload.json_text_or_number(marked, "$.p[*].q").alias("several"),
        payload.json_text_or_number(marked, "$.one[*].q").alias("single"),
        payload.json_list(marked, "$.p[*].q").alias("all"), payload.json_list(marked, "$.none").alias("none")).first()
    assert [row[k] for k in "netzs"] == ["1.50", "1e3", "true", "", 'a "1.50" null']
    assert [row["b" + k] for k in "ntso"] == ["1.50", "", 'a "1.50" null', ""]
    assert (row["several"], row["single"], row["all"], row["none"]) == ("", "b", ["a", None, "3.10"], [])
    long_body = spark.createDataFrame([('{"a":[' + "1," * 300_000 + '"' + "x1" * 300_000 + '"],"b":7.0}',)], "body string")
    assert long_body.select(payload.json_scalar(marked, "$.b")).first()[0] == "7.0"
    log = log_frame(spark, [(1, "2026-03-02 00:00:00", line(body=body))] * 2)
    members = {r["name"]: r["value"] for r in json_attributes(log).collect()}
    assert members["n"] == "1.50" and members["z"] is None and members["o"] == '{"k":2.0,"x":[null,"1"]}'
