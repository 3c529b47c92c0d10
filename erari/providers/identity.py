"""Provider entity resolution across tax ids and name variants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erari.functions.dates import format_iso_date
from erari.functions.numbers import sum_money, sum_money_wide
from erari.functions.text import name_key, strip, null_if_empty
from erari.invoices.cleaning import provider, get_provider_invoices
from erari.operators.components import find_connected_components
from erari.operators.reshape import prepare_for_skew_join, with_column_evaluated_once
from erari.operators.similarity import find_similar_pairs
from erari.workspace import materialize


def build_provider_directory(invoice_rows: DataFrame) -> DataFrame:
    """Return one record per tax id across all organizations, with its most frequent name and invoice statistics.

    A single pass aggregates each provider's invoices by name and by organization; these are then rolled up.
    ``total`` is null if it, or the amount of any of the ``oversized_invoices``, overflows the money type.
    """
    is_name_group = F.col("name").isNotNull()
    is_org_group = F.col("organization_id").isNotNull()
    return (
        get_provider_invoices(invoice_rows)
        .withColumn("name", null_if_empty(strip("nom_prov")))
        .groupingSets(
            [["provider", "name"], ["provider", "organization_id"]],
            "provider",
            "name",
            "organization_id",
        )
        .agg(
            F.count("*").alias("invoices"),
            sum_money_wide("amount").alias("total"),
            F.count_if(F.isnull("amount")).alias("oversized"),
            F.min("invoice_date").alias("first_date"),
            F.max("invoice_date").alias("last_date"),
        )
        .groupBy("provider")
        .agg(
            F.min_by(
                "name", F.when(is_name_group, F.struct(-F.col("invoices"), "name"))
            ).alias("usual_name"),
            F.count_if(is_name_group).alias("names"),
            F.count_if(is_org_group).alias("organizations"),
            F.sum(F.when(is_org_group, F.col("invoices"))).alias("invoices"),
            sum_money("total", where=is_org_group).alias("total"),
            format_iso_date(F.min("first_date")).alias("first_date"),
            format_iso_date(F.max("last_date")).alias("last_date"),
            F.sum(F.when(is_org_group, F.col("oversized"))).alias("oversized_invoices"),
        )
    )


def find_identity_groups(invoice_rows: DataFrame) -> DataFrame:
    """Group tax ids into connected components linked by shared names, across all invoice rows.

    Each id is linked only to the smallest id with the same name, so the number of edges grows
    linearly rather than quadratically with the number of ids sharing a name.
    """
    name_counts = invoice_rows.groupBy("nif_prov", "nom_prov").agg(
        F.count("*").alias("rows")
    )
    provider_names = materialize(
        with_column_evaluated_once(name_counts, "provider", provider())
        .filter(F.col("provider") != "")
        .select("provider", name_key("nom_prov").alias("name"), "rows")
    )
    edges = provider_names.join(
        prepare_for_skew_join(
            provider_names.groupBy("name").agg(F.min("provider").alias("first_user"))
        ),
        "name",
    )
    components = find_connected_components(
        edges, "provider", "first_user"
    ).withColumnRenamed("member", "provider")
    members = (
        provider_names.groupBy("provider")
        .agg(F.sum("rows").alias("rows"))
        .join(components, "provider", "left")
        .withColumn("group_id", F.coalesce("smallest", "provider"))
    )
    groups = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.sum("rows").alias("group_rows")
    )
    return members.join(prepare_for_skew_join(groups), "group_id").select(
        "provider", "group_id", "group_size", "group_rows"
    )


def find_similar_names(invoice_rows: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Return pairs of provider names that are likely duplicates, based on trigram similarity."""
    normalized_names = with_column_evaluated_once(
        invoice_rows.select("nom_prov").distinct(), "text", name_key("nom_prov")
    )
    return find_similar_pairs(
        normalized_names.select("text").distinct(), threshold
    ).toDF("name_a", "name_b", "similarity")
