"""The model registry: the full registration history and the current entry for each stage."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, SparkSession

from wardcast.functions.sql import derive, instant, text
from wardcast.operators.keyed import latest
from wardcast.session import create_small_dataframe, run_concurrently
from wardcast.sources.files import utc_now
from wardcast.sources.inputs import SCHEMAS
from wardcast.sources.store import Table

STAGING = "Staging"
PRODUCTION = "Production"

STAGE_KEY = ("model_name", "stage")
ENTRY_ORDER = ("registered_at", "entry_id")


def get_production_entries(log: DataFrame) -> DataFrame:
    """Return the latest Production entry for each model name."""
    return latest(log.where(f"stage = {text(PRODUCTION)}"), ["model_name"], ENTRY_ORDER)


def get_serving_entry(log: DataFrame, model_name: str) -> DataFrame:
    """Return the model's latest Production entry, or else its latest Staging entry, if any."""
    stage_filter = f"stage in ({text(PRODUCTION)}, {text(STAGING)})"
    entries = log.where(f"model_name = {text(model_name)} and {stage_filter}")
    flagged = derive(entries, in_production=f"stage = {text(PRODUCTION)}")
    top_entry = flagged.orderBy("in_production", *ENTRY_ORDER, ascending=False).limit(1)
    return top_entry.drop("in_production")


class Registry:
    """A model registry that tolerates late, out-of-order and duplicate entries.

    For each model and stage, the entry with the latest registration time is current.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._history = Table(spark, f"{path}/history")
        self._current = Table(spark, f"{path}/current")

    def apply(self, entries: DataFrame) -> "Registry":
        entries = entries.select(*SCHEMAS["registry_log"])
        run_concurrently(
            self._spark,
            lambda: self._history.append_new(entries, ["entry_id"]),
            lambda: self._current.upsert(entries, STAGE_KEY, ENTRY_ORDER),
        )
        return self

    def register_run(
        self, run: Mapping, stage: str, artifact_path: str | None
    ) -> "Registry":
        """Register one ``run`` (``model_name``, ``run_id``) at a stage as of the current time."""
        schema = "model_name string, run_id bigint, artifact_path string"
        entry = create_small_dataframe(
            self._spark, [{**run, "artifact_path": artifact_path}], schema
        )
        return self.register(entry, stage, f"run {run['run_id']} at {utc_now()}")

    def register(self, runs: DataFrame, stage: str, idempotency_key: str) -> "Registry":
        """Register ``runs`` (``model_name``, ``run_id``, ``artifact_path``) at a stage.

        Entry ids derive from ``idempotency_key``, so repeating a request registers nothing new.
        They are negative to avoid collisions with ids from the registration log.
        """
        hash_expr = f"xxhash64({text(idempotency_key)}, {text(stage)}, model_name)"
        entry_id = f"-1 - shiftrightunsigned({hash_expr}, 1)"
        entries = derive(
            runs, stage=text(stage), entry_id=entry_id, registered_at=instant(utc_now())
        )
        if self._current.exists():
            # The new entry must sort after the current one, even under clock skew.
            current_entries = self.current().selectExpr(
                *STAGE_KEY, "registered_at as held_since"
            )
            entries = derive(
                entries.join(current_entries, list(STAGE_KEY), "left"),
                registered_at="greatest(registered_at, held_since + interval 1 microsecond)",
            )
        self._history.append_new(entries.select(*SCHEMAS["registry_log"]), ["entry_id"])
        stored_entries = self.history().join(entries, "entry_id", "left_semi")
        self._current.upsert(stored_entries, STAGE_KEY, ENTRY_ORDER)
        return self

    def history(self) -> DataFrame:
        return self._history.read()

    def added_to(self, log: DataFrame) -> DataFrame:
        """Return the union of ``log`` and this registry's history, if it has any."""
        return self._history.added_to(log)

    def current(self) -> DataFrame:
        """Return the current entry for each model name and stage."""
        return self._current.read()

    def lookup(self, model_name: str, stage: str = PRODUCTION) -> Row | None:
        if not self._current.exists():
            return None
        condition = f"model_name = {text(model_name)} and stage = {text(stage)}"
        return self.current().where(condition).first()
