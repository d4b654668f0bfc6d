"""A batch Python data source over Redis key scans (``format("redis_keys")``).

One input partition per database URL; each scans its keys with ``SCAN`` and
the given pattern and returns ``key, type, value, items, fields, scored`` in
the shape ``sluice.sources.connectors.redis_values`` expects. The ``redis``
client library is a deployment dependency; without it the reader fails with a
clear message when it runs.
"""

from __future__ import annotations

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

REDIS_SCHEMA = (
    "key string, type string, value string, items array<string>, fields map<string,string>, "
    "scored array<struct<member:string,score:double>>"
)


class _Url(InputPartition):
    def __init__(self, url: str):
        self.url = url


class RedisKeysReader(DataSourceReader):
    def __init__(self, options: dict):
        self.urls = [u for u in options.get("urls", "").split(",") if u]
        self.pattern = options.get("pattern", "*")

    def partitions(self):
        return [_Url(u) for u in self.urls]

    def read(self, partition: _Url):
        try:
            import redis
        except ImportError as err:
            raise RuntimeError("the redis client library is needed to read Redis keys") from err
        client = redis.Redis.from_url(partition.url, decode_responses=True)
        for key in client.scan_iter(match=self.pattern, count=1000):
            kind = client.type(key)
            if kind == "string":
                yield (key, kind, client.get(key), None, None, None)
            elif kind == "list":
                yield (key, kind, None, client.lrange(key, 0, -1), None, None)
            elif kind == "set":
                yield (key, kind, None, sorted(client.smembers(key)), None, None)
            elif kind == "hash":
                yield (key, kind, None, None, client.hgetall(key), None)
            elif kind == "zset":
                yield (key, kind, None, None, None,
                       [{"member": m, "score": s} for m, s in client.zrange(key, 0, -1, withscores=True)])


class RedisKeysSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "redis_keys"

    def schema(self) -> str:
        return REDIS_SCHEMA

    def reader(self, schema):
        return RedisKeysReader(self.options)


def read_redis(spark, urls: list[str], pattern: str = "*"):
    """Every key matching ``pattern`` in each database URL (``redis://host:port/db``)."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(RedisKeysSource)
    return spark.read.format("redis_keys").option("urls", ",".join(urls)).option("pattern", pattern).load()
