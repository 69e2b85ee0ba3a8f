"""MIME flattening, headers, bodies and transfer alerts on made-up messages."""

from __future__ import annotations

import base64
import json
import time
from datetime import datetime

import pyarrow as pa
from pyspark.sql import functions as F

from tillstream.functions import exports
from tillstream.operators import mail

RUN = datetime(2026, 4, 1, 12, 0, 0)


def b64(text: str) -> str:
    return base64.urlsafe_b64encode(text.encode()).decode().rstrip("=")


def part(mime, data=None, filename="", att=None, parts=None, headers=None):
    body = {"size": 0}
    if data is not None:
        body["data"] = data
    if att is not None:
        body["attachmentId"] = att
    p = {"partId": "", "mimeType": mime, "filename": filename, "headers": headers or [], "body": body}
    if parts is not None:
        p["parts"] = parts
    return p


def messages(spark, payloads: dict[str, dict]):
    rows = [(mid, ["INBOX"], json.dumps(p)) for mid, p in payloads.items()]
    return spark.createDataFrame(rows, "msg_id string, label_ids array<string>, payload string")


def test_flatten_nested_attachments(spark):
    deep = part("multipart/mixed", parts=[part("text/plain", b64("hola")),
                                          part("multipart/mixed", parts=[
                                              part("multipart/mixed", parts=[
                                                  part("application/octet-stream", filename="FAC1.txt", att="A1")])]),
                                          part("image/png", filename="logo.png")])
    parts = mail.flatten_parts(messages(spark, {"m1": deep}))
    listing = mail.mime_parts(parts).orderBy("part_path").collect()
    assert [list(r.part_path) for r in listing] == [[], [0], [1], [1, 0], [1, 0, 0], [2]]
    atts = mail.attachment_parts(parts).collect()
    assert [(a.filename, a.attachment_id) for a in atts] == [("FAC1.txt", "A1")]


def test_headers_last_wins_and_date_in_own_offset(spark):
    hdrs = [{"name": "From", "value": "x@a.example"}, {"name": "from", "value": "Real <REAL@B.EXAMPLE>"},
            {"name": "Date", "value": "Sun, 29 Mar 2026 23:30:00 -0400"}]
    nodate = [{"name": "From", "value": "y@c.example"}, {"name": "Date", "value": "fecha desconocida"}]
    df = messages(spark, {"m1": part("text/plain", b64("x"), headers=hdrs), "m2": part("text/plain", b64("y"), headers=nodate)})
    rows = {r.msg_id: r for r in mail.message_headers(df, RUN).collect()}
    assert rows["m1"].sender == "real <real@b.example>" and str(rows["m1"].msg_date) == "2026-03-29"
    assert str(rows["m2"].msg_date) == "2026-04-01"


def test_bodies_prefer_plain_then_html(spark):
    html = "<html><style>p{}</style><p>Hola</p><!-- c --><h1>Eva Prueba le envi&oacute; $15</h1><script>x()</script></html>"
    df = messages(spark, {
        "plain": part("multipart/alternative", parts=[part("text/plain", b64("Ana sent you money")), part("text/html", b64("<p>x</p>"))]),
        "blank": part("multipart/alternative", parts=[part("text/plain", b64("   ")), part("text/html", b64(html))]),
        "root": part("text/plain", b64("solo")),
        "none": part("multipart/mixed", parts=[part("image/png", filename="a.png", att="Z")]),
    })
    bodies = {r.msg_id: r for r in mail.bodies_text(mail.message_bodies(mail.flatten_parts(df)), df).collect()}
    assert bodies["plain"].body == "Ana sent you money" and not bodies["plain"].is_html
    assert bodies["blank"].body == "Hola\nEva Prueba le envió $15" and bodies["blank"].is_html
    assert bodies["root"].body == "solo"
    assert bodies["none"].body == ""


def test_parts_at_any_depth_and_undecodable_data(spark):
    tree = part("application/octet-stream", filename="FAC1.txt", att="A1")
    for _ in range(40):
        tree = part("multipart/mixed", parts=[tree])
    parts = mail.flatten_parts(messages(spark, {"m1": tree}))
    assert parts.agg({"depth": "max"}).first()[0] == 40
    assert [a.filename for a in mail.attachment_parts(parts).collect()] == ["FAC1.txt"]
    blobs = spark.createDataFrame([("m1", "A1", "aGk"), ("m1", "A2", "aGkxx"), ("m1", "A3", "aGk=")], "msg_id string, attachment_id string, data string")
    assert {r.attachment_id: r.content for r in mail.distinct_blobs(blobs).collect()} == {"A1": b"hi", "A2": None, "A3": b"hi"}


def test_small_messages_share_output_batches():
    payload = '{"parts": [{"filename": "a.txt"}]}'
    batch = pa.RecordBatch.from_pydict({"msg_id": [str(i) for i in range(50)], "text": [payload] * 49 + [None]})
    out = list(exports.mime_nodes([batch]))
    assert len(out) == 1
    assert out[0]["msg_id"].to_pylist() == [str(i) for i in range(49) for _ in range(2)]
    assert out[0]["part_path"].to_pylist() == [[], [0]] * 49


def test_well_formed_attachments_need_no_clean_up(spark):
    """Made-up text of four million characters: with a stray one it takes the slow way, to the same bytes."""
    def timed(data):
        start = time.perf_counter()
        sha = spark.range(1).select(F.sha2(mail.decode_base64url(data), 256)).first()[0]
        return sha, time.perf_counter() - start

    text = F.repeat(F.lit("QUJD-_-_"), F.lit(500_000) + F.col("id").cast("int"))
    timed(text)
    (clean, fast), (stray, slow) = timed(text), timed(F.concat(F.lit("*"), text))
    assert clean == stray and 2 * fast < slow
