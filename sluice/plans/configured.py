"""Collection jobs run as their JSON configurations describe them.

A configuration has a ``name``, a ``reader``, a ``parser``, ``transforms`` in their
order, and ``senders``. Each part names its ``type`` and has its options beside it:

    {"name": "fw", "reader": {"type": "folder", "path": "/logs"}, "parser": {"type": "raw"},
     "transforms": [{"type": "expmatch", "expmatch": "^debug", "isdiscard": true}],
     "senders": [{"type": "file", "path": "/lake/fw"}]}

Readers and senders belong to a deployment, so they are given by type: a reader
makes a stream of lines from its options, a sender makes a sink from its options
and the job's name.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping
from urllib.parse import quote

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from sluice.operators import enrich, filters, transforms
from sluice.plans.connectors import decode_avro
from sluice.plans.logs import folder_records
from sluice.sinks.fan_out import Sink
from sluice.streaming.jobs import run_collection

Step = Callable[[DataFrame], DataFrame]
Reader = Callable[[dict], DataFrame]
Sender = Callable[[dict, str], Sink]


def _expmatch(options: dict) -> Step:
    """Tag records that match, or discard them."""
    rule = filters.regex_discard if options.get("isdiscard") else filters.regex_tag
    pattern, negate = options["expmatch"], bool(options.get("isnegate"))
    return lambda records: rule(records, pattern, negate)


def _label(options: dict) -> Step:
    key, value = options["key"], options["value"]
    return lambda records: transforms.label(records, key, value)


def _datamask(options: dict) -> Step:
    keys, sign_key = options["keys"], options["signkey"]
    transforms.check_mask_config(keys, sign_key)
    return lambda records: transforms.mask_fields(records, keys, sign_key)


def _avro(options: dict) -> Step:
    schema = json.dumps(options["schema"]) if isinstance(options["schema"], dict) else options["schema"]
    return lambda records: decode_avro(records, schema).drop("decoded", "raw")


def _vendor(options: dict) -> Step:
    """Attributes of the devices that the configuration lists."""
    columns = ["eqpt_ip", *enrich.DEVICE_FIELDS]
    rows = [tuple(device.get(column) for column in columns) for device in options["vendorInfo"]]
    schema = ", ".join(f"{column} string" for column in columns)
    return lambda records: enrich.vendor_enrich(records, records.sparkSession.createDataFrame(rows, schema))[0]


PARSERS: dict[str, Callable[[dict], Step]] = {"raw": lambda options: folder_records}
TRANSFORMS: dict[str, Callable[[dict], Step]] = {
    "expmatch": _expmatch, "label": _label, "datamask": _datamask, "avro": _avro, "vendor": _vendor,
}


def _of_type(kinds: Mapping[str, Callable], part: dict, what: str) -> Callable:
    if part["type"] not in kinds:
        raise ValueError(f"unknown {what} type {part['type']!r}")
    return kinds[part["type"]]


def configured_job(configuration: dict, readers: Mapping[str, Reader],
                   senders: Mapping[str, Sender]) -> tuple[DataFrame, list[Step], list[Sink]]:
    """The source, steps and sinks of one job. Types are checked before anything is read."""
    reader = _of_type(readers, configuration["reader"], "reader")
    steps = [_of_type(PARSERS, configuration["parser"], "parser")(configuration["parser"])]
    steps += [_of_type(TRANSFORMS, part, "transform")(part) for part in configuration.get("transforms", [])]
    makers = [(_of_type(senders, part, "sender"), part) for part in configuration["senders"]]
    return reader(configuration["reader"]), steps, [make(part, configuration["name"]) for make, part in makers]


def run_configured(configurations: Iterable[str], readers: Mapping[str, Reader], senders: Mapping[str, Sender],
                   checkpoint: str) -> dict[str, str]:
    """Run each job over what is there; returns the jobs that did not run to their end, with the reason.

    A configuration that is not JSON, lacks an option, names an unknown type or
    an earlier job is refused, and the others run. Each job keeps its
    own progress below ``checkpoint``, by its name.
    """
    failed, names = {}, set()
    for number, text in enumerate(configurations, 1):
        name = f"configuration {number}"
        try:
            configuration = json.loads(text)
            name = configuration["name"]
            if name in names:
                name = f"configuration {number}"
                raise ValueError(f"a job named {configuration['name']!r} exists already")
            names.add(name)
            source, steps, sinks = configured_job(configuration, readers, senders)
            run_collection(source, steps, sinks, f"{checkpoint}/{quote(name, safe='')}")
        except KeyError as error:
            failed[name] = f"missing {error}"
        except (ValueError, StreamingQueryException) as error:
            failed[name] = str(error)
    return failed
