"""Features served together: views joined as of each row's date, and training rows for given users and times."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from travelfeat.operators.asof import join_as_of
from travelfeat.session import materialize
from travelfeat.sources.online import publish_changes
from travelfeat.sources.sinks import current_partitions, read_partitions

# Up to this many keys, those that are asked for are sent to all tasks, 8 bytes each.
FEW_KEYS = 5_000_000
ENTITY = ["uuid", "profile_type", "lob"]


@dataclass
class ServedView:
    """All features of a view, or those in ``columns``. Rows older than ``max_age_days`` are not served."""
    name: str
    rows: DataFrame
    columns: list[str] | None = None
    keys: list[str] = field(default_factory=lambda: list(ENTITY))
    max_age_days: int = 0


@dataclass
class FeatureService:
    """A named set of feature views. The first one defines the rows and their dates."""
    name: str
    views: list[ServedView]
    online: bool = False
    description: str = ""

    def to_frame(self) -> DataFrame:
        """The first view's rows with the features of all views.

        Another view adds its newest row that is not newer than the row's date;
        without one within its age limit, its features are null. A name that
        an earlier view has too gets the view's name before it.
        """
        first = self.views[0]
        wanted = [c for c in first.columns or first.rows.columns if c not in {*first.keys, "date_part"}]
        out = first.rows.select(*first.keys, "date_part", *wanted)
        for view in self.views[1:]:
            taken = set(out.columns)
            names = {c: f"{view.name}__{c}" if c in taken else c
                     for c in view.columns or view.rows.columns if c not in {*view.keys, "date_part"}}
            if len({*names.values()} - taken) < len(names):
                raise ValueError(f"two views of service {self.name} are both called {view.name}")
            renamed = view.rows.select(*view.keys, "date_part", *[F.col(c).alias(name) for c, name in names.items()])
            out = join_as_of(out, renamed, view.keys, list(names.values()), max_age_days=view.max_age_days)
        return out

    def publish(self, path: str) -> dict[str, int]:
        """Bring the service's online lookup table up to date; how many entities were added, changed and removed."""
        if not self.online:
            raise ValueError(f"feature service {self.name} is not served online")
        return publish_changes(self.to_frame(), path, self.views[0].keys)


def _rows_asked_for(stored: DataFrame, asked: DataFrame, keys: list[str]) -> DataFrame:
    """Leave out rows of other keys before the wide rows are sorted. Keys are compared by a hash, so a few others may stay."""
    wanted = materialize(asked.select(F.xxhash64(*keys).alias("__key")).distinct(), "asked-keys")
    if wanted.count() > FEW_KEYS:
        return stored
    return stored.join(F.broadcast(wanted), F.xxhash64(*keys) == F.col("__key"), "left_semi")


def features_at(spark: SparkSession, path: str, asked: DataFrame, keys: list[str], time: str = "event_time",
                columns: list[str] | None = None, max_age_days: int = 7) -> DataFrame:
    """Add the stored features that were known at each row's ``time`` to ``asked``, and ``feature_age`` in days.

    ``asked`` has any list of ``keys`` and times. The features come from the
    newest stored day that isn't later than the time's (UTC) day; without one
    within ``max_age_days`` they are null. Only the days that can matter are read.
    """
    asked = asked.withColumn("date_part", F.to_date(time))
    days = {row[0] for row in asked.select("date_part").distinct().collect() if row[0]}  # a calendar at most
    needed = {str(day - timedelta(days=age)) for day in days for age in range(max_age_days + 1)}
    stored = read_partitions(spark, path, "date_part", only=needed & current_partitions(spark, path).keys())
    stored = _rows_asked_for(stored, asked, keys)
    columns = columns or [c for c in stored.columns if c not in {*keys, "date_part", *asked.columns}]
    return join_as_of(asked, stored, keys, columns, max_age_days=max_age_days, age="feature_age").drop("date_part")
