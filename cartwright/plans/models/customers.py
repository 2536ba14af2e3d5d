"""Customer entity resolution and behavioural segmentation."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    get,
    greatest,
    lit,
    log1p,
    nullif,
    struct,
    trim,
    unix_date,
)

from cartwright.functions.dates import utc_day
from cartwright.functions.money import total
from cartwright.functions.text import lower_case
from cartwright.operators.components import connected_components, build_edges_by_value
from cartwright.operators.frames import union_all
from cartwright.operators.joins import join_dimension
from cartwright.sources.readers import read_table
from cartwright.sources.schema import CUSTOMER, ORDERS
from cartwright.sources.scratch import materialize


def link_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that are transitively linked by email, or by both name and city.

    Values are lowercased and trimmed before matching; empty values never match. Each group
    is identified by its lowest ``customer_id``.
    """
    customers = read_table(spark, data_dir, CUSTOMER)
    normalized = {
        column: nullif(lower_case(trim(column)), lit(""))
        for column in ("email", "name", "city")
    }
    accounts = customers.withColumns(normalized)
    edges = union_all(
        build_edges_by_value(
            accounts.dropna(subset=match_key), "customer_id", match_key
        )
        for match_key in (["email"], ["name", "city"])
    )
    members = connected_components(edges).toDF("customer_id", "group_id")
    group_sizes = members.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    roots = group_sizes.withColumn("customer_id", col("group_id"))
    linked = join_dimension(members, group_sizes, "group_id").unionByName(roots)
    return customers.join(linked, "customer_id", "left").select(
        "customer_id",
        coalesce("group_id", "customer_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def segment_customers(
    spark: SparkSession, data_dir: str, *, segments: int = 5, seed: int = 42
) -> DataFrame:
    """Cluster customers by recency, frequency and monetary value (RFM).

    Runs k-means on the log-transformed, standardized features. Segments are numbered from 0
    in ascending order of centroid spend.
    """
    rfm = materialize(
        read_table(spark, data_dir, ORDERS)
        .groupBy("customer_id")
        .agg(
            unix_date(utc_day(F.max("order_date"))).alias("last_day"),
            count("*").alias("order_count"),
            total("total_amount").alias("total_spent"),
        )
    )
    spent = greatest("total_spent", lit(0))
    features = struct("last_day", "order_count", spent.alias("spent"))
    latest_day, has_variation = rfm.agg(
        F.max("last_day"), F.min(features) != F.max(features)
    ).first()
    rfm = rfm.withColumn("recency_days", (latest_day or 0) - col("last_day"))
    output_columns = ["customer_id", "recency_days", "order_count", "total_spent"]
    if not has_variation:
        return rfm.select(*output_columns, lit(0).alias("segment"))

    log_features = array(log1p("recency_days"), log1p("order_count"), log1p(spent))
    training = rfm.withColumn("logs", array_to_vector(log_features))
    scaler = StandardScaler(inputCol="logs", outputCol="features", withMean=True)
    kmeans = KMeans(k=segments, seed=seed, maxIter=60, tol=0.01)
    model = Pipeline(stages=[scaler, kmeans]).fit(training)
    cluster_spend = [
        (centroid[-1], i)
        for i, centroid in enumerate(model.stages[-1].clusterCenters())
    ]
    segment_by_cluster = lit(
        [sorted(cluster_spend).index(entry) for entry in cluster_spend]
    )
    return model.transform(training).select(
        *output_columns, get(segment_by_cluster, "prediction").alias("segment")
    )
