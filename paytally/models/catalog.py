"""Registry of the thirteen models in the tested build, keyed by name."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from paytally.models.dimensions import collapse_customers, translate_products
from paytally.models.reconciliation import reconcile
from paytally.models.rollups import roll_up_items, roll_up_payments
from paytally.models.staging import stage_source
from paytally.sources.landed import read_source
from paytally.sources.schemas import SOURCES

MART = "fct_order_reconciliation"


@dataclass(frozen=True)
class DerivedModel:
    """A model definition. ``needs`` lists the upstream models passed to ``build``, in argument order."""

    layer: str
    build: Callable[..., DataFrame]
    needs: tuple[str, ...]


# Bronze layer: maps each staging model to its source.
STAGING_MODELS = {f"stg_{source}": source for source in SOURCES}

DERIVED_MODELS = {
    "dim_customers": DerivedModel("silver", collapse_customers, ("stg_customers",)),
    "dim_products": DerivedModel(
        "silver", translate_products, ("stg_products", "stg_category_translation")
    ),
    "int_order_values": DerivedModel("silver", roll_up_items, ("stg_order_items",)),
    "int_order_payments": DerivedModel(
        "silver", roll_up_payments, ("stg_order_payments",)
    ),
    MART: DerivedModel(
        "gold", reconcile, ("stg_orders", "int_order_values", "int_order_payments")
    ),
}


class Models(dict[str, DataFrame]):
    """Model DataFrames for one set of sources, built lazily on first access."""

    def __init__(self, load_source: Callable[[str], DataFrame]):
        super().__init__()
        self._source = load_source

    @classmethod
    def landed(cls, spark: SparkSession, root: str) -> "Models":
        """Create models from the sources under a landing root."""
        return cls(lambda name: read_source(spark, root, name))

    @classmethod
    def over(cls, sources: Mapping[str, DataFrame]) -> "Models":
        """Create models from a mapping of source names to DataFrames."""
        return cls(sources.__getitem__)

    def __missing__(self, name: str) -> DataFrame:
        if name in STAGING_MODELS:
            self[name] = stage_source(
                STAGING_MODELS[name], self._source(STAGING_MODELS[name])
            )
        else:
            model = DERIVED_MODELS[name]
            self[name] = model.build(*(self[dependency] for dependency in model.needs))
        return self[name]

    def expose(self, names: Iterable[str]) -> None:
        """Register the named models as temporary SQL views, without materialising them."""
        for name in names:
            self[name].createOrReplaceTempView(name)
