"""Column expressions on small hand-built rows."""

from pyspark.sql import functions as F

from skysentry.functions.cookies import clean_cookie, cookie_value
from skysentry.functions.decoding import escape_decode, form_decode
from skysentry.functions.fields import filter_url, split_parts, part
from skysentry.functions.masking import mask_identifiers, mask_phones
from skysentry.functions.payload import counted_params, last_param, page_document, xml_is_well_formed
from skysentry.functions.regex import anchored, full_match

H_PHONE = "5DAAD257487F1B493114181A22E37EB5"  # MD5 of 13800000000


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_phone_masking(spark):
    assert one(spark, mask_phones, "13800000000") == H_PHONE
    assert one(spark, mask_phones, "abc13800000000xy") == f"abc{H_PHONE}xy"
    assert one(spark, mask_phones, "13800000000,13800000000") == f"{H_PHONE},{H_PHONE}"
    for unchanged in ["913800000000", "x18100000000x", "%2213800000000"[:3] + "913800000000"]:
        assert one(spark, mask_phones, unchanged) == unchanged
    assert one(spark, mask_phones, None) is None
    once = one(spark, mask_phones, "tel=13800000000")
    assert one(spark, mask_phones, once) == once


def test_id_masking(spark):
    import hashlib

    def h(text):
        return hashlib.md5(text.encode()).hexdigest().upper()

    assert one(spark, mask_identifiers, "i=00000019900101000X;") == f"i={h('00000019900101000X')};"
    assert one(spark, mask_identifiers, "i=000000900101000;") == f"i={h('000000900101000')};"
    assert one(spark, mask_identifiers, "123456789012345678") == h("123456789012345678")
    # 16 and 17 digits without X are not identifiers.
    assert one(spark, mask_identifiers, "1234567890123456") == "1234567890123456"
    assert one(spark, mask_identifiers, "a13800000000b") == f"a{H_PHONE}b"


def test_split_and_url(spark):
    nine = "#CS#".join(["a"] * 9)
    assert one(spark, lambda c: part(split_parts(c), 9), nine) == ""
    assert one(spark, lambda c: part(split_parts(c), 1), None) == ""
    assert one(spark, filter_url, "t#CS#/x#CS#GET") == "/x"
    assert one(spark, filter_url, "t#CS#/x#CS##CS#") == ""
    assert one(spark, filter_url, None) == ""


def test_full_match_anchors(spark):
    assert one(spark, lambda c: full_match(c, ".*\\.js"), "/a.js")
    assert not one(spark, lambda c: full_match(c, ".*\\.js"), "/a.js?v=1")
    assert not one(spark, lambda c: full_match(c, "/a"), "/a\n")
    assert anchored("\\Qa.b").endswith("\\E)\\z")


def test_params_last_wins(spark):
    params = counted_params(F.col("v"))
    got = spark.createDataFrame([("a=1&a=2=3&a=&b",)], "v string").select(
        last_param(params, "a").alias("a"), last_param(params, "b").alias("b")).first()
    assert got["a"] == "2" and got["b"] is None


def test_decoders(spark):
    assert one(spark, form_decode, "a+b%E4%B8%AD") == "a b中"
    assert one(spark, form_decode, "%zz") is None
    assert one(spark, escape_decode, "%u4E2D%u56FD") == "中国"
    assert one(spark, escape_decode, "a+b%41") == "a+bA"
    assert one(spark, escape_decode, "%uD83D%uDE00") == "\U0001F600"
    assert one(spark, escape_decode, "%uD83D") is None
    assert one(spark, escape_decode, "%zz") is None


def test_cookies(spark):
    raw = " JSESSIONID=a1 ;  lang=zh\t; JSESSIONID=b2\x00; userId4logCookie=U1; bad"
    assert one(spark, clean_cookie, raw) == "JSESSIONID=a1;lang=zh;JSESSIONID=b2;userId4logCookie=U1;bad"
    assert one(spark, lambda c: cookie_value(clean_cookie(c), "JSESSIONID"), raw) == "b2"
    assert one(spark, lambda c: cookie_value(clean_cookie(c), "userId4logCookie"), raw) == "U1"
    assert one(spark, lambda c: cookie_value(clean_cookie(c), "JSESSIONID"), None) == ""


def test_xml_guard(spark):

    def ok(c):
        return xml_is_well_formed(page_document(c))

    assert one(spark, ok, "<?xml version='1.0'?><page><A>1</A></page>")
    assert not one(spark, ok, "<page><A>1<B>2</B></page>")
    assert not one(spark, ok, "<page><A>1</A>")
    assert not one(spark, ok, "no page here")
