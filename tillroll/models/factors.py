"""Latent factor model: a score is the dot product of a client vector and a product vector."""

from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillroll.functions.vectors import is_valid_vector
from tillroll.operators.clients import filter_by_clients
from tillroll.session import run_concurrently
from tillroll.workspace import save

SOLVERS = ("mllib", "sums")


@dataclass(frozen=True)
class Settings:
    """Settings for implicit-feedback alternating least squares (Hu, Koren and Volinsky, 2008).

    An observed client-product pair has confidence ``1 + alpha * purchases``. A vector's penalty is
    ``regularisation`` times its number of observed pairs.

    ``solver`` is ``mllib`` or ``sums``; see :mod:`tillroll.models.training`. MLlib partitions
    clients into ``blocks``, and products into at least as many; allow one block per few million
    observed pairs. Both settings affect the random initialisation along with ``seed``, so neither
    is ever derived from the data.
    """

    factors: int = 10
    regularisation: float = 1.0
    alpha: float = 40.0
    iterations: int = 20
    seed: int = 42
    solver: str = "mllib"
    blocks: int = 4

    def __post_init__(self) -> None:
        below_minimum = min(self.factors, self.iterations, self.blocks) < 1
        if (
            below_minimum
            or self.regularisation <= 0
            or self.alpha < 0
            or self.solver not in SOLVERS
        ):
            raise ValueError(f"no model can be fitted with {self}")


@dataclass(frozen=True)
class FactorModel:
    """Client factors (``client``, ``features``) and product factors (``item_id``, ``features``)."""

    clients: DataFrame
    products: DataFrame
    settings: Settings = Settings()

    @classmethod
    def from_tables(
        cls, clients: DataFrame, products: DataFrame, settings: Settings = Settings()
    ) -> "FactorModel":
        """Build a model from external vectors, dropping wrong-length and non-finite ones."""
        is_valid = is_valid_vector(col("features"), settings.factors)
        return cls(clients.filter(is_valid), products.filter(is_valid), settings)

    @classmethod
    def from_stacked(
        cls, vectors: DataFrame, settings: Settings = Settings()
    ) -> "FactorModel":
        """Build a model from the output of :meth:`stacked`."""

        def select_side(side: str, id_col: str) -> DataFrame:
            return vectors.filter(col("side") == side).select(
                col("id").alias(id_col), "features"
            )

        return cls(
            select_side("client", "client"), select_side("product", "item_id"), settings
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FactorModel":
        """Load a model written by :meth:`save`."""
        clients, products, settings_df = (
            spark.read.parquet(f"{path}/{table}")
            for table in ("client_factors", "product_factors", "settings")
        )
        return cls(clients, products, Settings(**settings_df.first().asDict()))

    def save(self, path: str) -> "FactorModel":
        """Write factors and settings, overwriting any existing model; return the reloaded model."""
        spark = self.clients.sparkSession
        settings_cols = (
            lit(value).alias(name) for name, value in asdict(self.settings).items()
        )
        settings_df = spark.range(1, numPartitions=1).select(*settings_cols)
        clients, products, _ = run_concurrently(
            spark,
            lambda: save(self.clients, f"{path}/client_factors"),
            lambda: save(self.products, f"{path}/product_factors"),
            lambda: save(settings_df, f"{path}/settings"),
        )
        return FactorModel(clients, products, self.settings)

    def for_clients(self, client_ids: DataFrame) -> "FactorModel":
        """Return a copy of the model filtered to the clients in ``client_ids``."""
        return replace(self, clients=filter_by_clients(self.clients, client_ids))

    def for_products(self, item_ids: DataFrame) -> "FactorModel":
        """Return a copy of the model filtered to the products in ``item_ids``."""
        return replace(
            self, products=self.products.join(item_ids, "item_id", "left_semi")
        )

    def stacked(self) -> DataFrame:
        """Union both factor tables as ``side`` (client or product), ``id`` and ``features``."""
        clients = self.clients.select(lit("client").alias("side"), "client", "features")
        products = self.products.select(lit("product"), "item_id", "features")
        return clients.union(products).withColumnRenamed("client", "id")
