"""HTTP and SOAP fetching over a table of requests.

Requests are rows (``url, method, headers, body`` plus any key columns), so
Spark spreads them over tasks; each task builds one transport (one connection
pool) and sends its requests with retries. The transport is injectable: a
callable taking the request as a dict and returning ``(status, body bytes)``.
"""

from __future__ import annotations

import hashlib
import json
import urllib.request
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, IntegerType, StringType, StructField, StructType

from sluice.functions.text import MAX_RECORD_BYTES
from sluice.session import scratch_dir
from sluice.sources.documents import xml_children_of

Transport = Callable[[dict], tuple[int, bytes]]


def urllib_transport() -> Transport:
    """A plain HTTP transport (standard library), one per task."""
    opener = urllib.request.build_opener()

    def send(req: dict) -> tuple[int, bytes]:
        data = req.get("body")
        r = urllib.request.Request(
            req["url"], data=data.encode("utf-8") if isinstance(data, str) else data,
            method=req.get("method") or "GET", headers=dict(req.get("headers") or {}),
        )
        try:
            with opener.open(r, timeout=30) as resp:
                return resp.status, resp.read()
        except urllib.error.HTTPError as err:
            return err.code, b""
        except OSError:
            return 0, b""

    return send


def multipart_form(body: str | None) -> tuple[str, bytes]:
    """A JSON object as a multipart form: its content type and bytes.

    Every key is a field. Text is sent as it is, other values as JSON; the
    boundary occurs nowhere in the body.
    """
    fields = json.loads(body or "{}")
    texts = {name: value if isinstance(value, str) else json.dumps(value) for name, value in fields.items()}
    boundary = hashlib.sha256((body or "").encode("utf-8", "surrogatepass")).hexdigest()
    while any(boundary in text for pair in texts.items() for text in pair):
        boundary = hashlib.sha256(boundary.encode()).hexdigest()
    form = []
    for name, text in texts.items():
        quoted = name.replace('"', "%22").replace("\r", "%0D").replace("\n", "%0A")
        form.append(f'--{boundary}\r\nContent-Disposition: form-data; name="{quoted}"\r\n\r\n{text}\r\n')
    data = "".join([*form, f"--{boundary}--\r\n"]).encode("utf-8", "surrogatepass")
    return f"multipart/form-data; boundary={boundary}", data


def _as_sent(request: dict) -> dict:
    """The request as it is sent: a JSON body becomes a form if its content type asks for one."""
    headers = dict(request.get("headers") or {})
    kind = next((k for k, v in headers.items() if k.lower() == "content-type" and (v or "").lower().strip() == "multipart/form-data"), None)
    if kind is None:
        return request
    headers[kind], body = multipart_form(request.get("body"))
    return request | {"headers": headers, "body": body}


def http_fetch(requests: DataFrame, transport_factory: Callable[[], Transport] = urllib_transport,
               attempts: int = 10, max_bytes: int | None = MAX_RECORD_BYTES, keep: list[str] | None = None
               ) -> tuple[DataFrame, DataFrame]:
    """(responses, rejects). A request succeeds only with status 200 within ``attempts`` tries.

    Responses larger than ``max_bytes`` are rejects too, unless it is none. A
    request with the content type ``multipart/form-data`` sends the fields of
    its JSON body as a form. ``keep`` columns of the
    request are carried to both outputs.
    """
    keep = keep or []
    in_schema = requests.schema
    keep_fields = [in_schema[k] for k in keep]
    out_schema = StructType(
        keep_fields
        + [StructField("url", StringType()), StructField("status", IntegerType()),
           StructField("body", BinaryType()), StructField("attempts", IntegerType()),
           StructField("reject", StringType())]
    )
    arrow_schema = to_arrow_schema(out_schema)

    def run(batches):
        send = transport_factory()
        for batch in batches:
            rows = batch.to_pylist()
            out = {f.name: [] for f in arrow_schema}
            for req in rows:
                status, body, tries, sent = 0, b"", 0, _as_sent(req)
                while tries < attempts:
                    tries += 1
                    status, body = send(sent)
                    if status == 200:
                        break
                reject = None
                if status != 200:
                    reject, body = f"status {status} after {tries} attempts", None
                elif max_bytes is not None and body is not None and len(body) > max_bytes:
                    reject, body = "oversize", None
                for k in keep:
                    out[k].append(req.get(k))
                out["url"].append(req.get("url"))
                out["status"].append(status)
                out["body"].append(body)
                out["attempts"].append(tries)
                out["reject"].append(reject)
            yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)

    # Written once: reading both results must not send a request again.
    spark, path = requests.sparkSession, f"{scratch_dir(requests.sparkSession, 'fetched')}/rows"
    requests.mapInArrow(run, out_schema).write.parquet(path)
    fetched = spark.read.schema(out_schema).parquet(path)
    ok = fetched.filter(F.col("reject").isNull()).drop("reject")
    bad = fetched.filter(F.col("reject").isNotNull()).select(*keep, "url", "status", "attempts", "reject")
    return ok, bad


def soap_fetch(requests: DataFrame, body_node: str, transport_factory: Callable[[], Transport] = urllib_transport,
               attempts: int = 10, keep: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """POST SOAP requests as text/xml and list the children of ``body_node`` as (tag, text).

    An answer that is no well-formed XML is a reject.
    """
    posted = requests.withColumn("method", F.lit("POST")).withColumn(
        "headers", F.create_map(F.lit("Content-Type"), F.lit("text/xml; charset=utf-8"))
    )
    ok, bad = http_fetch(posted, transport_factory, attempts, keep=keep)

    @F.pandas_udf("array<struct<tag:string,text:string>>")
    def children(bodies):
        import pandas as pd

        def one(b):
            try:
                return [{"tag": t, "text": x} for t, x in xml_children_of(bytes(b), body_node)]
            except Exception:
                return None

        return pd.Series([one(b) for b in bodies])

    read = ok.withColumn("children", children(F.col("body")))
    broken = read.filter(F.col("children").isNull()).select(*bad.columns[:-1], F.lit("not XML").alias("reject"))
    return read.filter(F.col("children").isNotNull()), bad.unionByName(broken)
