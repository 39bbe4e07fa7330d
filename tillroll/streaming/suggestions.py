"""Streaming jobs that serve recommendations and keep the underlying model up to date."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillroll.models.factors import FactorModel
from tillroll.models.scoring import recommend
from tillroll.models.training import train_model
from tillroll.models.updating import fold_in
from tillroll.operators.catalog import get_item_ids_by_name, build_new_catalog_entries
from tillroll.operators.clients import select_distinct_clients, filter_by_clients
from tillroll.operators.joins import skew_join, join_lookup
from tillroll.operators.ranking import DEFAULT_TOP_K
from tillroll.session import run_concurrently
from tillroll.sources.stored_tables import (
    AppendTable,
    KeyedTable,
    partition_by_id_range,
    compute_net_totals,
)
from tillroll.streaming.counts import InteractionCounts
from tillroll.streaming.runner import StreamJob
from tillroll.workspace import checkpoint, stage

# Maximum number of most-purchased product names to broadcast (a few dozen megabytes).
_MAX_BROADCAST_NAMES = 1 << 19


class ServeRequests(StreamJob):
    """Respond to each request once, with the top ``k`` named products or a failure status.

    A request with no recommendations produces a single row with rank 0.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        model: FactorModel,
        catalog: DataFrame,
        k: int = DEFAULT_TOP_K,
    ):
        super().__init__(spark, base_path)
        self.model = model
        self.catalog = stage(catalog, "catalog")
        self.k = k
        schema = """
            request_id bigint, rank bigint, status string, item_id bigint, name string, score double
        """
        self.answers = AppendTable(spark, f"{base_path}/answers", schema)

    def transform(self, requests_df: DataFrame) -> DataFrame:
        return requests_df.select("request_id", "client")

    def store(self, batch_df: DataFrame, version: int) -> None:
        known_clients_df = checkpoint(filter_by_clients(self.model.clients, batch_df))
        recommendations_df = recommend(
            replace(self.model, clients=known_clients_df), self.catalog, self.k
        )
        statuses_df = known_clients_df.select("client", lit("ok").alias("status"))
        responses_df = join_lookup(
            batch_df,
            statuses_df.join(recommendations_df, "client", "left"),
            "client",
            "left",
        )
        self.answers.append(
            version, responses_df.fillna({"status": "unknown_client", "rank": 0})
        )

    def read(self) -> DataFrame:
        return self.answers.read()


class ModelRefresh(InteractionCounts):
    """Update the model and each client's published recommendations as tickets arrive.

    Each micro-batch updates the interaction counts and assigns the next catalog IDs to new
    products. Most batches then run an incremental *fold-in*: they compute factor vectors for new
    products and for clients whose counts changed, and publish recommendations for those clients
    only. Every ``refit_every``-th batch fully retrains the model and publishes recommendations for
    every client with an interaction count.

    A client's recommendations are deleted if all of its tickets were voided. Recommendations for
    clients that exist only in the initial model are deleted at the first refit. The ``version``
    column identifies the batch that published each row.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        model: FactorModel,
        catalog: DataFrame,
        refit_every: int = 24,
        k: int = DEFAULT_TOP_K,
    ):
        super().__init__(spark, base_path)
        self.settings = model.settings
        self.refit_every = refit_every
        self.k = k
        self.catalog = KeyedTable(
            spark, f"{base_path}/catalog", "item_id bigint, name string", ["item_id"]
        )
        # Client and product vectors share a table so that a refit replaces both in one commit.
        self.vectors = KeyedTable(
            spark,
            f"{base_path}/vectors",
            "side string, id bigint, features array<float>",
            ["side", "id"],
            partition_by_id_range("id"),
        )
        self.suggestions = KeyedTable(
            spark,
            f"{base_path}/suggestions",
            "client bigint, rank bigint, item_id bigint, name string, score double, version bigint",
            ["client"],
            partition_by_id_range("client"),
        )
        if self.suggestions.latest_version() is None:
            self.catalog.create(catalog)
            self.vectors.create(model.stacked())
            initial_recommendations_df = recommend(model, self.catalog.read(), k)
            self.suggestions.create(
                initial_recommendations_df.withColumn("version", lit(0))
            )

    def model(self) -> FactorModel:
        """Load the current model from the vectors table."""
        return FactorModel.from_stacked(self.vectors.read(), self.settings)

    def store(self, batch_df: DataFrame, version: int) -> None:
        super().store(batch_df, version)
        count_deltas_df = self.counts.added(version)
        # The counts and suggestions tables are keyed by ``client``; vectors by ``side`` and ``id``.
        keys_df = select_distinct_clients(count_deltas_df).selectExpr(
            "client", "'client' AS side", "client AS id"
        )
        catalog, changed_keys_df = run_concurrently(
            self.spark,
            lambda: self._extend_catalog(count_deltas_df, version),
            lambda: stage(keys_df, "touched"),
        )

        should_refit = version % self.refit_every == 0
        client_filter_df = None if should_refit else changed_keys_df
        if not self.vectors.has_version(version):
            counts_df = self._counts_for(client_filter_df, catalog)
            if should_refit:
                self.vectors.overwrite(
                    version, train_model(counts_df, self.settings).stacked()
                )
            else:
                self.vectors.merge(
                    version,
                    fold_in(self.model(), counts_df).stacked(),
                    clear=changed_keys_df,
                )

        recommendations_df = recommend(
            self._model_for(client_filter_df), catalog, self.k
        )
        recommendations_df = recommendations_df.withColumn("version", lit(version))
        if should_refit:
            self.suggestions.overwrite(version, recommendations_df)
        else:
            self.suggestions.merge(version, recommendations_df, clear=changed_keys_df)

    def _extend_catalog(self, count_deltas_df: DataFrame, version: int) -> DataFrame:
        # IDs of products that have a vector but no catalog name must not be reassigned.
        model_item_ids_df = self.model().products.select("item_id")
        existing_items_df = self.catalog.read().unionByName(
            model_item_ids_df, allowMissingColumns=True
        )
        self.catalog.merge(
            version,
            build_new_catalog_entries(
                count_deltas_df.select("name").distinct(), existing_items_df
            ),
        )
        return stage(self.catalog.read(), "catalog")

    def _counts_for(
        self, clients_df: DataFrame | None, catalog: DataFrame
    ) -> DataFrame:
        """Stage and return counts by ``item_id`` for the given clients (all if ``None``)."""
        item_ids_df = stage(get_item_ids_by_name(catalog), "ids")
        count_deltas_df = skew_join(
            self.counts.terms(clients_df), item_ids_df, "name", _MAX_BROADCAST_NAMES
        )
        # Shuffle once, with numeric columns only, and reuse the partitioning for the aggregation
        # and the per-client linear systems. Skew is bounded: regardless of its ticket count, a
        # client has at most one row per product and stored version.
        return stage(
            compute_net_totals(
                count_deltas_df.drop("name").repartition("client"), "purchases"
            ),
            "counts",
        )

    def _model_for(self, clients_df: DataFrame | None) -> FactorModel:
        """Return a staged model with all products and the given clients (all if ``None``)."""
        vectors_df = self.vectors.read()
        if clients_df is not None:
            vectors_df = vectors_df.filter("side = 'product'").union(
                self.vectors.read(keys=clients_df)
            )
        return FactorModel.from_stacked(stage(vectors_df, "model"), self.settings)

    def read(self) -> DataFrame:
        return self.suggestions.read()
