"""Surrogate keys: numbering by ranges equals one global numbering; dimensions are joined by their own size."""

from __future__ import annotations

from pyspark.sql import functions as F

from tokolytics.operators.keys import with_surrogate_key
from tokolytics.plans.context import OrderData
from tokolytics.plans.model import OrderModel


def _sorted_keys(rows, names):
    def order(row):
        return tuple((row[n] is None, row[n] or "") for n in names)
    return {tuple(r[n] for n in names): i for i, r in enumerate(sorted(rows, key=order), 1)}


def test_range_numbering_equals_single_window(spark):
    # Place names made up for the test: NULLs in either column, case and accents.
    values = [(p, c) for p in ["JAWA BARAT", "Bali", None, "jawa barat", "Ñ"] for c in
              ["Kota Bandung", "KAB. BOGOR", None, "", "kota bandung", "Denpasar", "Ñgawi"]]
    df = spark.createDataFrame(values, "provinsi string, kota string").repartition(5)
    expected = _sorted_keys([{"provinsi": p, "kota": c} for p, c in values], ["provinsi", "kota"])
    for distributed in (False, True):
        got = with_surrogate_key(df, "k", ["provinsi", "kota"], distributed=distributed).collect()
        assert {(r["provinsi"], r["kota"]): r["k"] for r in got} == expected
        assert sorted(r["k"] for r in got) == list(range(1, len(values) + 1))
    groups = df.withColumn("kind", F.length("kota") % 3)
    for distributed in (False, True):
        got = with_surrogate_key(groups, "k", ["provinsi", "kota"], distributed=distributed, within=["kind"]).collect()
        for kind in {r["kind"] for r in got}:
            own = [r for r in got if r["kind"] == kind]
            assert {(r["provinsi"], r["kota"]): r["k"] for r in own} == _sorted_keys(own, ["provinsi", "kota"])


def test_each_dimension_is_broadcast_by_its_own_size(spark, data_root):
    data = OrderData(spark, f"{data_root}/odd")
    # Long city names made up for the test, different in every order, make one large dimension.
    city = F.concat(*[F.sha2(F.concat("order_id", F.lit(str(n))), 512) for n in range(8)])
    model = OrderModel(data.clean.withColumn("kota_kabupaten", city), data.rules)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    try:
        joins = lambda part: model.orders(part)._jdf.queryExecution().sparkPlan().toString()
        assert "BroadcastHashJoin" in joins("status")
        assert "BroadcastHashJoin" not in joins("location")
        assert model.orders("status", "location").count() == data.clean.count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
