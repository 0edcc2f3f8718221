"""Row builders and order-insensitive comparison for the tests."""

from __future__ import annotations

import decimal
import math

from pyspark.sql import DataFrame, SparkSession

from subscriber_analytics.schemas import RAW_SCHEMAS


def raw(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """A raw table from dicts; columns left out are NULL."""
    schema = RAW_SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def sub(phone, record_id=1, owner_name="HA级", owner_code="00", sm_name="数字电视", run_name="正常",
        run_time="2023-06-01 00:00:00", open_time="2015-01-01 00:00:00", force=None, sm_code=None):
    return dict(record_id=record_id, phone_no=phone, owner_name=owner_name, owner_code=owner_code,
                sm_name=sm_name, run_name=run_name, run_time=run_time, open_time=open_time,
                force=force, sm_code=sm_code)


def bill(phone, fee_code="0J", should_pay="30.00", favour_fee="0", bill_month="2023-05",
         sm_name="数字电视", owner_name="HA级", owner_code="00"):
    return dict(phone_no=phone, owner_name=owner_name, owner_code=owner_code, sm_name=sm_name,
                fee_code=fee_code, should_pay=should_pay, favour_fee=favour_fee, bill_month=bill_month)


def order(phone, record_id=1, offername="基本包", cost="39.00", effdate="2023-01-01 00:00:00",
          expdate="2099-12-31 00:00:00", optdate="2023-01-01 10:00:00", mode_time="Y",
          offertype="0", prodstatus="YY", sm_name="数字电视", run_name="正常",
          owner_name="HA级", owner_code="00"):
    return dict(record_id=record_id, phone_no=phone, owner_name=owner_name, owner_code=owner_code,
                sm_name=sm_name, run_name=run_name, cost=cost, offername=offername, effdate=effdate,
                expdate=expdate, optdate=optdate, mode_time=mode_time, offertype=offertype,
                prodstatus=prodstatus)


def view(phone, duration="600000", res_type="1", origin_time="2023-05-01 20:00:13",
         end_time="2023-05-01 20:10:13", sm_name="数字电视", owner_name="HA级", owner_code="00"):
    return dict(phone_no=phone, owner_name=owner_name, owner_code=owner_code, sm_name=sm_name,
                duration=duration, res_type=res_type, origin_time=origin_time, end_time=end_time)


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def sorted_rows(rows) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=_key)


def rows_of(df: DataFrame) -> list[tuple]:
    return sorted_rows(df.collect())


def as_dict(df: DataFrame, key: str = "phone_no") -> dict:
    """Rows keyed by one column, each as a dict of the other columns."""
    out = {}
    for r in df.collect():
        d = r.asDict()
        k = d.pop(key)
        out[k] = d if len(d) > 1 else next(iter(d.values()))
    return out
