
import pytest

import model
from changeweave.operators import records as R
from changeweave.plans import inputs as I

LOGS = ["order_log", "contact_log", "address_log", "item_log"]
SPECS = {"order_log": R.ORDER, "contact_log": R.CONTACT, "address_log": R.ADDRESS,
         "item_log": R.ITEM}


def _decode(spark, spec, values, key="1"):
    rows = [("T", 0, i, None, key, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, "
                                     "timestamp timestamp, key string, value string")
    return [r.asDict() for r in R.decode(df, spec).orderBy("offset").collect()]


def test_item_golden_cases(spark):
    # Made-up item records, including deliberately broken ones.
    out = _decode(spark, R.ITEM, [
        '{"id":1,"description":"a:b","price":"12.50"}',
        '{"id":"1"}',
        '{"id":"1","price":"10000000"}',
        '{"id":"1","price":"12,25"}',
        '{"id":"1","price":" 1.5e3 "}',
        '{"id":"1","price":"R$ 3,50"}',
        '{"id":"1","price":""}',
        '{"id":"1","price":true}',
        'null',
    ])
    assert (out[0]["id"], out[0]["description"], out[0]["price"], out[0]["reason"]) == \
        ("1", "a:b", 12.5, None)
    assert (out[1]["description"], out[1]["price"]) == (None, 0.0)
    assert out[2]["price"] == 1e7
    assert out[3]["reason"] == "bad_value"
    assert out[4]["price"] == 1500.0
    assert out[5]["reason"] == "bad_value"
    assert out[6]["price"] == 0.0 and out[6]["reason"] is None
    assert out[7]["reason"] == "bad_value"
    assert out[8]["deleted"] is True and out[8]["reason"] is None and out[8]["price"] is None


def test_contact_golden_cases(spark):
    # Made-up contact records, including deliberately broken ones.
    values = [
        '{"id":"","name":"x"}',
        '{"id":"9007199254740993"}',
        '{"id":1,"id":2}',
        '{"id":1.9}',
        '{"id":1,"name":{"a":1}}',
        '{"id":1,"age":30}',
        '{"ID":1}',
        '{bad',
        "{'id':1}",
        '[{"id":1}]',
        '',
        ' null ',
        None,
        ' {"id":" 007 ","name":"N"} trailing text',
        '{"id":"+5","name":12,"email":false}',
        '{"id":"12345678901234567890"}',
        '{\n  "id": "3",\n  "name": "Multi Line"\n}',
        '{"id":"1","name":"Yu "x" R"}',
        '{"id":"1e3"}',
    ]
    out = _decode(spark, R.CONTACT, values)
    assert (out[0]["id"], out[0]["name"], out[0]["reason"]) == (None, "x", None)
    assert out[1]["id"] == 9007199254740993
    assert out[2]["id"] == 2
    assert [o["reason"] for o in out[3:5]] == ["bad_value", "bad_value"]
    assert [o["reason"] for o in out[5:7]] == ["unknown_field", "unknown_field"]
    assert [o["reason"] for o in out[7:11]] == ["malformed"] * 4
    assert out[11]["deleted"] and out[12]["deleted"]
    assert (out[13]["id"], out[13]["name"], out[13]["reason"]) == (7, "N", None)
    assert (out[14]["id"], out[14]["name"], out[14]["email"]) == (5, "12", "false")
    assert out[15]["reason"] == "bad_value"
    assert (out[16]["id"], out[16]["name"]) == (3, "Multi Line")
    assert out[17]["reason"] == "malformed"
    assert out[18]["reason"] == "bad_value"


def test_text_fields_keep_numbers_as_written(spark):
    # Made-up item records with numbers where text is expected.
    written = ["1.50", "1.0", "1e3", "-0", "0", "12345678901234567890123.40", "7", "true"]
    out = _decode(spark, R.ITEM, [f'{{"id":{x},"description":{x}}}' for x in written])
    assert [(o["id"], o["description"], o["reason"]) for o in out] == [(x, x, None) for x in written]


def test_objects_with_repeated_names_are_bad_values(spark):
    # Made-up item records, most of them broken on purpose.
    out = _decode(spark, R.ITEM, [
        '{"description":{"a":1,"a":2}}', '{"id":"1","price":[{"a":1,"a":2}]}', '{"description":{"a":1,"a":2}',
        '{"x":1,"description":{"a":1,"a":2}}', '{"price":NaN}', '{"description":Infinity}'])
    assert [o["reason"] for o in out] == [
        "bad_value", "bad_value", "malformed", "unknown_field", "malformed", "malformed"]


def test_null_key_and_order_rules(spark):
    out = _decode(spark, R.CONTACT, ['{"id":"1"}'], key=None)
    assert out[0]["reason"] == "null_key"
    orders = _decode(spark, R.ORDER, [
        '{"id":"1","itemId":"1"}', 'null', None, '{"id":"1","customerId":"01","itemId":1}',
        '{"id":"x","customerId":"1"}'], key=None)
    assert [o["reason"] for o in orders] == [
        "missing_required", "missing_required", "missing_required", None, "bad_value"]
    assert orders[3]["customer_id"] == 1


@pytest.mark.parametrize("log", LOGS)
def test_decode_matches_model(spark, odd, log):
    expected = {(r["partition"], r["offset"]): r for r in model.decoded(odd, log)}
    got = {(r["partition"], r["offset"]): r.asDict()
           for r in I.decoded(spark, odd, log).dropDuplicates(["topic", "partition", "offset"]).collect()}
    assert expected.keys() == got.keys()
    cols = [c for c in SPECS[log].columns] + ["reason"]
    for k, e in expected.items():
        for c in cols:
            if e["reason"] is None or c == "reason":
                assert got[k][c] == e[c], (k, c, e["value"])


def test_accepted_plus_rejected_is_all_records(spark, odd):
    for log in LOGS:
        dec = I.decoded(spark, odd, log)
        acc = R.accepted(dec, SPECS[log]).count()
        rej = R.rejects(dec).count()
        distinct = dec.select("topic", "partition", "offset").distinct().count()
        assert acc + rej == distinct


def test_decoded_filter_does_not_repeat_parsing(spark, odd):
    def parses(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("from_json")

    # One parse of every row and one kept for rows that the first refuses.
    assert parses(I.orders(spark, odd)) == parses(I.decoded(spark, odd, "order_log")) == 2
