"""Entry points: each job takes a Spark session and the folder of source tables.

The folder holds ``order_exports.parquet`` and the five rule tables as
``<name>.parquet``.  Each job returns a DataFrame; jobs that publish tables write
them under the session's warehouse folder (``spark.tokolytics.output.dir`` overrides it)
before returning.  Jobs with ``**settings`` pass them on to the plan function of that name,
which says what can be set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tokolytics.plans import category as C
from tokolytics.plans import checks as K
from tokolytics.plans import eda as E
from tokolytics.plans import history as H
from tokolytics.plans import marts as MT
from tokolytics.plans import payment as P
from tokolytics.plans import pipeline as PL
from tokolytics.plans import profiling as PR
from tokolytics.plans import region as R
from tokolytics.plans import screening as SC
from tokolytics.plans import shipping as S
from tokolytics.plans import status as ST
from tokolytics.plans import trend as T
from tokolytics.plans import writeup as W
from tokolytics.plans.context import order_data
from tokolytics.session import dataset_tag, materialize, output_root
from tokolytics.sources.exports import parse_export_files
from tokolytics.streaming.late_exports import arrival_report, current_orders, start_export_stream
from tokolytics.streaming.order_stream import STREAM_COLUMNS, read_stream_table, start_order_stream


def _model(spark: SparkSession, source_dir: str):
    return order_data(spark, source_dir).model


def _raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_data(spark, source_dir).raw


def _clean(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_data(spark, source_dir).clean


# ---- load, clean, stream ---------------------------------------------------------

def load_order_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the raw export as text, every delivered row, into the raw order table."""
    data = order_data(spark, source_dir)
    return PL.load_raw(data, PL.store_for(spark, source_dir))


def load_order_exports_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the exports that the marketplace delivers as CSV files, every record of each, as text."""
    files = spark.read.parquet(f"{source_dir.rstrip('/')}/export_files.parquet")
    return PL.store_for(spark, source_dir).write(parse_export_files(files), "order_exports_csv")


def screen_export_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check every delivered file, write its faulty records to the quarantine table and count them."""
    files = spark.read.parquet(f"{source_dir.rstrip('/')}/export_files.parquet")
    records = materialize(SC.screen_records(files), "screened_records")
    PL.store_for(spark, source_dir).write(records.where("size(faults) > 0").drop("missing_columns"), "quarantined_records")
    return SC.screening_report(records)


def clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and write the typed, normalised, flagged clean order table."""
    data = order_data(spark, source_dir)
    return PL.write_clean(data, PL.store_for(spark, source_dir))


def stream_order_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the export stream over everything available and return the maintained table."""
    data = order_data(spark, source_dir)
    root = output_root(spark, source_dir)
    table = f"{root}/stream/clean_orders"
    checkpoint = spark.conf.get("spark.sql.streaming.checkpointLocation", None)
    # Every source has a checkpoint of its own.
    checkpoint = f"{checkpoint.rstrip('/')}/{dataset_tag(source_dir)}" if checkpoint else f"{root}/stream/_checkpoint"
    # As a pattern, the path may name a single file as well as a folder of part files.
    query = start_order_stream(spark, f"{source_dir.rstrip('/')}/order_exports.parque[t]", data.rules.payment_aliases,
                               table, checkpoint)
    query.awaitTermination()
    return read_stream_table(spark, table).select(*STREAM_COLUMNS)


def stream_late_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all export files in order of arrival, write the order table and return what each file changed."""
    root = f"{output_root(spark, source_dir)}/stream/late_exports"
    checkpoint = spark.conf.get("spark.sql.streaming.checkpointLocation", None)
    checkpoint = f"{checkpoint.rstrip('/')}/late-{dataset_tag(source_dir)}" if checkpoint else f"{root}/_checkpoint"
    aliases = order_data(spark, source_dir).rules.payment_aliases
    start_export_stream(spark, f"{source_dir.rstrip('/')}/export_files.parque[t]", aliases, root, checkpoint).awaitTermination()
    PL.store_for(spark, source_dir).write(current_orders(spark, root), "exported_orders")
    return arrival_report(spark, root)


# ---- what successive exports say about the same orders ---------------------------

def _exported(spark: SparkSession, source_dir: str) -> DataFrame:
    files = spark.read.parquet(f"{source_dir.rstrip('/')}/export_files.parquet")
    return H.exported_orders(files, order_data(spark, source_dir).rules.payment_aliases)


def order_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every version of each order with the time it was valid, and return its main columns."""
    history = PL.store_for(spark, source_dir).write(H.order_history(_exported(spark, source_dir)), "order_history")
    return history.select(*H.HISTORY_COLUMNS)


def open_order_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    return H.open_order_outcomes(_exported(spark, source_dir), order_data(spark, source_dir).rules.payment_groups)


def monthly_trend_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return H.monthly_trend_revisions(_exported(spark, source_dir))


# ---- profiling and checks --------------------------------------------------------

def profile_raw_columns(spark, source_dir):
    return PR.profile_raw_columns(_raw(spark, source_dir))


def raw_full_duplicates(spark, source_dir):
    return PR.raw_full_duplicates(_raw(spark, source_dir))


def raw_missing_overlap(spark, source_dir):
    return PR.raw_missing_overlap(_raw(spark, source_dir))


def missing_period_months(spark, source_dir):
    return PR.missing_period_months(_raw(spark, source_dir))


def raw_value_counts(spark, source_dir, column_name=None):
    """Value counts of one raw text column, or of all profiled ones."""
    raw = _raw(spark, source_dir)
    return PR.raw_value_counts(raw, column_name) if column_name else PR.raw_value_counts_all(raw)


def raw_top_provinces(spark, source_dir):
    return PR.raw_top_provinces(_raw(spark, source_dir))


def completed_zero_payment(spark, source_dir):
    return PR.completed_zero_payment(_raw(spark, source_dir))


def date_format_samples(spark, source_dir, **settings):
    return PR.date_format_samples(_raw(spark, source_dir), **settings)


def qty_summary(spark, source_dir):
    return PR.qty_summary(_clean(spark, source_dir))


def clean_flag_summary(spark, source_dir):
    return PR.clean_flag_summary(_clean(spark, source_dir))


def clean_value_counts(spark, source_dir):
    return PR.clean_value_counts(_clean(spark, source_dir))


def province_value_counts(spark, source_dir):
    return PR.province_value_counts(_clean(spark, source_dir))


def validate_clean_orders(spark, source_dir):
    data = order_data(spark, source_dir)
    return K.validate_clean_orders(data.raw, data.clean)


def validate_order_model(spark, source_dir):
    return K.validate_order_model(_model(spark, source_dir))


def check_unmapped_labels(spark, source_dir):
    return K.check_unmapped_labels(_model(spark, source_dir))


# ---- model -----------------------------------------------------------------------

def build_order_model(spark, source_dir):
    return PL.build_order_model(spark, source_dir)


def publish_order_views(spark, source_dir):
    return PL.publish_order_views(spark, source_dir)


def dim_date(spark, source_dir):
    return _model(spark, source_dir).dim_date


def dim_status(spark, source_dir):
    return _model(spark, source_dir).dim_status


def dim_cancellation_reason(spark, source_dir):
    return _model(spark, source_dir).dim_cancellation_reason


def dim_payment_method(spark, source_dir):
    return _model(spark, source_dir).dim_payment_method


def dim_location(spark, source_dir):
    return _model(spark, source_dir).dim_location


def dim_shipping(spark, source_dir):
    return _model(spark, source_dir).dim_shipping


def dim_category(spark, source_dir):
    return _model(spark, source_dir).dim_category


def bridge_order_category(spark, source_dir):
    return _model(spark, source_dir).bridge_order_category


def fact_orders(spark, source_dir):
    return _model(spark, source_dir).fact_orders


def orders_region(spark, source_dir):
    return _model(spark, source_dir).orders_region


def shipping_parsed(spark, source_dir):
    return _model(spark, source_dir).shipping_parsed


# ---- marts -------------------------------------------------------------------------

def model_table_profile(spark, source_dir):
    return PL.model_table_profile(spark, source_dir)


def dim_location_keys_stable(spark, source_dir):
    return PL.dim_location_keys_stable(spark, source_dir)


def build_marts(spark, source_dir):
    return PL.build_marts(spark, source_dir)


def reconcile_marts(spark, source_dir):
    return PL.reconcile_marts(_model(spark, source_dir))


def export_marts_parquet(spark, source_dir):
    return PL.export_marts_parquet(spark, source_dir)


def mart_overview_kpi(spark, source_dir):
    return MT.overview_kpi(_model(spark, source_dir))


def mart_monthly_trend(spark, source_dir):
    return MT.monthly_trend(_model(spark, source_dir))


def mart_order_status(spark, source_dir):
    return MT.order_status(_model(spark, source_dir))


def mart_cancellation_reason(spark, source_dir):
    return MT.cancellation_reason(_model(spark, source_dir))


def mart_payment_method(spark, source_dir):
    return MT.payment_method(_model(spark, source_dir))


def mart_regional_province(spark, source_dir):
    return MT.regional_province(_model(spark, source_dir))


def mart_regional_city(spark, source_dir):
    return MT.regional_city(_model(spark, source_dir))


def mart_category(spark, source_dir):
    return MT.category(_model(spark, source_dir))


def mart_category_pair(spark, source_dir):
    return MT.category_pair(_model(spark, source_dir))


def mart_shipping_kurir(spark, source_dir):
    return MT.shipping_kurir(_model(spark, source_dir))


def mart_shipping_region_failure(spark, source_dir):
    return MT.shipping_region_failure(_model(spark, source_dir))


def mart_order_cube(spark, source_dir):
    """Write the mart that combines month, region, payment group and courier, and return it."""
    return PL.store_for(spark, source_dir).write(MT.order_cube(_model(spark, source_dir)), "mart_order_cube", max_files=1)


# ---- EDA ---------------------------------------------------------------------------

def eda_monthly_orders(spark, source_dir):
    return E.monthly_orders(_clean(spark, source_dir))


def eda_payment_cancel(spark, source_dir):
    return E.payment_cancel(_clean(spark, source_dir))


def eda_top_provinces(spark, source_dir):
    return E.top_provinces(_clean(spark, source_dir))


def eda_category_count(spark, source_dir):
    return E.category_count(_clean(spark, source_dir))


def eda_qty_buckets(spark, source_dir):
    return E.qty_buckets(_clean(spark, source_dir))


def eda_top_shipping_options(spark, source_dir):
    return E.top_shipping_options(_clean(spark, source_dir))


def shipping_payment_correlation(spark, source_dir):
    return E.shipping_payment_correlation(_clean(spark, source_dir))


def revenue_year_change(spark, source_dir):
    return T.revenue_year_change(_clean(spark, source_dir))


def payment_value_buckets(spark, source_dir):
    return E.payment_value_buckets(_clean(spark, source_dir))


def numeric_quantiles(spark, source_dir):
    return E.numeric_quantiles(_clean(spark, source_dir))


# ---- status, cancellation, returns ---------------------------------------------------

def cancel_by_actor(spark, source_dir):
    return ST.cancel_by_actor(_model(spark, source_dir))


def cancel_by_payment_method(spark, source_dir):
    return ST.cancel_by_payment_method(_model(spark, source_dir))


def reason_by_payment_group(spark, source_dir):
    return ST.reason_by_payment_group(_model(spark, source_dir))


def cancel_monthly(spark, source_dir):
    return ST.cancel_monthly(_model(spark, source_dir))


def cancel_by_qty_bucket(spark, source_dir):
    return ST.cancel_by_qty_bucket(_model(spark, source_dir))


def reason_share_by_dimension(spark, source_dir, **settings):
    return ST.reason_share_by_dimension(_model(spark, source_dir), **settings)


def reason_by_actor(spark, source_dir):
    return ST.reason_by_actor(_model(spark, source_dir))


def return_by_status_group(spark, source_dir):
    return ST.return_by_status_group(_model(spark, source_dir))


def return_overview(spark, source_dir):
    return ST.return_overview(_model(spark, source_dir))


def return_full_vs_partial(spark, source_dir):
    return ST.return_full_vs_partial(_model(spark, source_dir))


def return_by_payment_group(spark, source_dir):
    return ST.return_by_payment_group(_model(spark, source_dir))


def return_by_province(spark, source_dir, **settings):
    return ST.return_by_province(_model(spark, source_dir), **settings)


def return_by_category(spark, source_dir, **settings):
    return ST.return_by_category(_model(spark, source_dir), **settings)


def return_by_qty_bucket(spark, source_dir):
    return ST.return_by_qty_bucket(_model(spark, source_dir))


def return_monthly(spark, source_dir):
    return ST.return_monthly(_model(spark, source_dir))


# ---- payment ---------------------------------------------------------------------------

def payment_method_value(spark, source_dir):
    return P.payment_method_value(_model(spark, source_dir))


def payment_group_value(spark, source_dir):
    return P.payment_group_value(_model(spark, source_dir))


def payment_mix_monthly(spark, source_dir):
    return P.payment_mix_monthly(_model(spark, source_dir))


def payment_mix_by_qty(spark, source_dir):
    return P.payment_mix_by_qty(_model(spark, source_dir))


def payment_mix_by_value(spark, source_dir):
    return P.payment_mix_by_value(_model(spark, source_dir))


def payment_mix_by_province(spark, source_dir, **settings):
    return P.payment_mix_by_province(_model(spark, source_dir), **settings)


def shipping_by_payment_group(spark, source_dir):
    return P.shipping_by_payment_group(_model(spark, source_dir))


def cod_share_top_shipping_options(spark, source_dir):
    return P.cod_share_top_shipping_options(_model(spark, source_dir))


def discount_by_payment_group(spark, source_dir):
    return P.discount_by_payment_group(_model(spark, source_dir))


def zero_payment_orders(spark, source_dir):
    return P.zero_payment_orders(_model(spark, source_dir))


# ---- region ------------------------------------------------------------------------------

def city_name_quality(spark, source_dir):
    return R.city_name_quality(_model(spark, source_dir))


def city_name_patterns(spark, source_dir):
    return R.city_name_patterns(_model(spark, source_dir))


def city_name_variants(spark, source_dir):
    return R.city_name_variants(_model(spark, source_dir))


def similar_city_names(spark, source_dir):
    return R.similar_city_names(_model(spark, source_dir))


def multi_province_city_names(spark, source_dir):
    return R.multi_province_city_names(_model(spark, source_dir))


def top_cities(spark, source_dir):
    return R.top_cities(_model(spark, source_dir))


def city_concentration(spark, source_dir):
    return R.city_concentration(_model(spark, source_dir))


def province_scorecard(spark, source_dir):
    return R.province_scorecard(_model(spark, source_dir))


def region_scorecard(spark, source_dir):
    return R.region_scorecard(_model(spark, source_dir))


def cancel_cod_split(spark, source_dir, **settings):
    return R.cancel_cod_split(_model(spark, source_dir), **settings)


def shipping_cost_by_region(spark, source_dir):
    return R.shipping_cost_by_region(_model(spark, source_dir))


def monthly_java_cod_mix(spark, source_dir):
    return R.monthly_java_cod_mix(_model(spark, source_dir))


def reason_mix_by_region(spark, source_dir):
    return R.reason_mix_by_region(_model(spark, source_dir))


# ---- category ----------------------------------------------------------------------------

def category_name_quality(spark, source_dir):
    return C.category_name_quality(_model(spark, source_dir))


def category_listing(spark, source_dir):
    return C.category_listing(_model(spark, source_dir))


def similar_category_names(spark, source_dir):
    return C.similar_category_names(_model(spark, source_dir))


def category_incidence(spark, source_dir):
    return C.category_incidence(_model(spark, source_dir))


def category_bulk(spark, source_dir, **settings):
    return C.category_bulk(_model(spark, source_dir), **settings)


def category_top_partner(spark, source_dir):
    return C.category_top_partner(_model(spark, source_dir))


def top_category_trend(spark, source_dir):
    return C.top_category_trend(_model(spark, source_dir))


def category_coverage(spark, source_dir):
    return C.category_coverage(_model(spark, source_dir))


# ---- shipping ------------------------------------------------------------------------------

def shipping_option_listing(spark, source_dir):
    return S.shipping_option_listing(_model(spark, source_dir))


def service_tier_scorecard(spark, source_dir):
    return S.service_tier_scorecard(_model(spark, source_dir))


def shipping_subsidy_by_courier(spark, source_dir):
    return S.shipping_subsidy_by_courier(_model(spark, source_dir))


def courier_scorecard(spark, source_dir):
    return S.courier_scorecard(_model(spark, source_dir))


def failure_by_courier(spark, source_dir):
    return S.failure_by_courier(_model(spark, source_dir))


def courier_failure_adjusted(spark, source_dir):
    return S.courier_failure_adjusted(_model(spark, source_dir))


def weight_by_tier(spark, source_dir):
    return S.weight_by_tier(_model(spark, source_dir))


# ---- figures from the write-ups --------------------------------------------------------------

def cod_share_decomposition(spark, source_dir, **settings):
    return W.cod_share_decomposition(_model(spark, source_dir), **settings)


def rate_gap_attribution(spark, source_dir, **settings):
    return W.rate_gap_attribution(_model(spark, source_dir), **settings)


def period_rate_compare(spark, source_dir, **settings):
    return W.period_rate_compare(_model(spark, source_dir), **settings)


def topk_share(spark, source_dir, **settings):
    return W.topk_share(_model(spark, source_dir), **settings)


def failure_per_cod_by_region(spark, source_dir):
    return W.failure_per_cod_by_region(_model(spark, source_dir))
