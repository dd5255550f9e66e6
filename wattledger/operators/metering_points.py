"""Select the metering points for each login and group linked customers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.operators.components import connected_components
from wattledger.operators.joins import join_summary
from wattledger.workspace import checkpoint_rows

CONSUMPTION = "consumption"
PRODUCTION = "production"

# Finnish source values from the grid company: a consumption point's type, the note on a connection
# that also produces, and the name of the virtual production device.
CONSUMPTION_TYPE = "kulutus"
PRODUCING_CONNECTION_NOTE = "Liittymällä tuotannon käyttöpaikka."
PRODUCTION_DEVICE = "Tuotannon virtuaalilaite"


def select_metering_points(logins: DataFrame) -> DataFrame:
    """Return each parsed customer document's ``outcome`` and the metering points of its first customer.

    ``consumption_gsrn`` is matched by point type, ``service_gsrn`` by note (as the web service
    does), and ``production_gsrn`` by device. If several points match, the last one is used.
    """
    outcome = (
        F.when(F.col("customers").isNull(), "unreadable")
        .when(~F.col("has_token"), "no_token")
        .when(F.size("customers") == 0, "no_customer")
        .otherwise("ok")
    )
    with_first_customer = logins.withColumn("outcome", outcome).withColumn(
        "customer",
        F.when(F.col("outcome") == "ok", F.get(F.map_entries("customers"), 0)),
    )

    def find_last_gsrn(predicate: Callable[[Column], Column]) -> Column:
        return F.try_element_at(
            F.filter("customer.value.meteringpoints", predicate), F.lit(-1)
        )["gsrn"]

    return with_first_customer.select(
        "doc_id",
        "outcome",
        F.col("customer.key").alias("customer_key"),
        find_last_gsrn(lambda point: point["type"] == CONSUMPTION_TYPE).alias(
            "consumption_gsrn"
        ),
        find_last_gsrn(
            lambda point: point["additional_information"] == PRODUCING_CONNECTION_NOTE
        ).alias("service_gsrn"),
        find_last_gsrn(
            lambda point: point["device"]["name"] == PRODUCTION_DEVICE
        ).alias("production_gsrn"),
    )


def filter_by_selected_points(
    documents: DataFrame, selection: DataFrame, by_note: bool = False
) -> DataFrame:
    """Keep the reading documents whose metering point is selected for their data type by at least one login."""
    consumption_gsrn = F.col("service_gsrn" if by_note else "consumption_gsrn")
    gsrn_by_type = F.create_map(
        F.lit(CONSUMPTION),
        consumption_gsrn,
        F.lit(PRODUCTION),
        F.col("production_gsrn"),
    )
    points = selection.select(
        F.explode(gsrn_by_type).alias("data_type", "gsrn")
    ).distinct()
    return join_summary(documents, points, ["data_type", "gsrn"], "left_semi")


def customer_groups(logins: DataFrame) -> DataFrame:
    """Return each customer key with the ``group_key`` and ``group_size`` of its connected component.

    Keys are linked by a shared document or metering point. Each key gets an edge to the minimum key
    of that document or point, which connects them with one edge per key instead of all pairs.
    """
    customers = logins.select(
        F.array_min(F.map_keys("customers")).alias("least_key"), F.explode("customers")
    )
    customer_points = checkpoint_rows(
        customers.select(
            "key",
            "least_key",
            F.explode_outer("value.meteringpoints.gsrn").alias("gsrn"),
        ).distinct()
    )
    point_keys = customer_points.filter(F.col("gsrn") != "").select("gsrn", "key")
    point_edges = join_summary(
        point_keys,
        point_keys.groupBy("gsrn").agg(F.min("key").alias("least_key")),
        ["gsrn"],
    )
    edges = customer_points.unionByName(point_edges).select(
        F.col("key").alias("node"), F.col("least_key").alias("neighbour")
    )

    members = (
        customer_points.select(F.col("key").alias("node"))
        .distinct()
        .join(connected_components(edges), "node", "left")
        .select(
            F.col("node").alias("customer_key"),
            F.coalesce("root", "node").alias("group_key"),
        )
    )
    sizes = members.groupBy("group_key").agg(F.count("*").alias("group_size"))
    return join_summary(members, sizes, ["group_key"]).select(
        "customer_key", "group_key", "group_size"
    )
