"""Saved production models: one row per market and target, and each target's specification."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from milkshed.operators.boosted_trend import MODEL_SCHEMA, Specification
from milkshed.operators.features import TARGETS, validate_target
from milkshed.sources.stored_table import TableLayout
from milkshed.sources.warehouse import Warehouse

MODELS_LAYOUT = TableLayout(
    f"market_id bigint, target string, {MODEL_SCHEMA}", "target"
)


class ModelStore:
    """Store models with one specification per target, so markets added later are forecast too."""

    def __init__(self, warehouse: Warehouse):
        self._table = warehouse.table("models", MODELS_LAYOUT)

    def initialise(self) -> None:
        """Save the default specification for every target that has none yet."""
        saved_specs = self._table.state().notes
        self._table.annotate(
            {
                name: Specification().to_json()
                for name in TARGETS
                if name not in saved_specs
            }
        )

    def save(
        self, target: str, models: DataFrame, specification: Specification
    ) -> None:
        """Overwrite only the given target's models and specification, in one commit."""
        target_models = models.filter(col("target") == validate_target(target))
        self._table.replace(
            target_models, [target], notes={target: specification.to_json()}
        )

    def load(self, *targets: str) -> DataFrame:
        return self._table.read([validate_target(target) for target in targets])

    def specification(self, target: str) -> Specification:
        saved_specs = self._table.state().notes
        if validate_target(target) not in saved_specs:
            raise LookupError(
                f"nothing is saved for target {target}; initialise or develop it first"
            )
        return Specification.from_json(saved_specs[target])
