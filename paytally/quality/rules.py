"""Declarative data quality rules, evaluated together in a single pass.

Nulls violate only ``NotNull``, and string comparisons are exact.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.operators.joins import anti_join
from paytally.operators.rows import create_report_df, union_by_name

Frames = Mapping[str, DataFrame]

RESULT_SCHEMA = "model string, column_name string, rule string, rows_checked bigint, failures bigint, passed boolean"

# Sentinel counter ID for row-level count records, whose value lists the counter IDs to increment.
_ROW_COUNT_ID = -1


@dataclass(frozen=True)
class Rule:
    """A constraint on one column of a model."""

    model: str
    column: str

    kind: ClassVar[str]
    # SQL for the failure count of one candidate value with ``occurrences`` rows and ``parents`` parent rows.
    # If None, every candidate row counts as a failure regardless of its value.
    failures: ClassVar[str | None] = None

    def suspects(self) -> Column:
        """Return a predicate matching the candidate rows that may violate the rule."""
        return F.isnotnull(self.column)

    def violations(self, models: Frames) -> DataFrame:
        """Return the rule's violations. The result is empty if the rule passes."""
        return models[self.model].where(self.suspects())

    def _suspect_values(self, models: Frames) -> DataFrame:
        return (
            models[self.model]
            .where(self.suspects())
            .groupBy(self.column)
            .agg(F.expr("count(*) AS occurrences"))
        )


@dataclass(frozen=True)
class NotNull(Rule):
    """Fails for each row where the column is null."""

    kind = "not_null"

    def suspects(self) -> Column:
        return F.isnull(self.column)


@dataclass(frozen=True)
class Between(Rule):
    """Fails for each row outside the bounds, which are inclusive and optional."""

    least: float | None = None
    greatest: float | None = None

    kind = "between"

    def suspects(self) -> Column:
        value = F.col(self.column)
        return (value < self.least) | (value > self.greatest)


@dataclass(frozen=True)
class Unique(Rule):
    """Fails once for each duplicated value."""

    kind = "unique"
    failures = "int(occurrences > 1)"

    def violations(self, models: Frames) -> DataFrame:
        return self._suspect_values(models).where("occurrences > 1")


@dataclass(frozen=True)
class AcceptedValues(Rule):
    """Fails once for each distinct value outside the accepted set."""

    values: tuple

    kind = "accepted_values"
    failures = "1"

    def suspects(self) -> Column:
        return F.isnotnull(self.column) & ~F.col(self.column).isin(*self.values)

    def violations(self, models: Frames) -> DataFrame:
        return self._suspect_values(models)


@dataclass(frozen=True)
class Relationship(Rule):
    """Fails for each row whose foreign key has no match in the parent model's column."""

    parent_model: str
    parent_column: str

    kind = "relationships"
    failures = "if(parents = 0, occurrences, 0)"

    def violations(self, models: Frames) -> DataFrame:
        parent_keys = (
            models[self.parent_model].select(self.parent_column).toDF(self.column)
        )
        return anti_join(super().violations(models), parent_keys, self.column)


RULE_TYPES = {
    rule_type.kind: rule_type
    for rule_type in (NotNull, Between, Unique, AcceptedValues, Relationship)
}


def create_rule(model: str, column: str, kind: str, **parameters) -> Rule:
    """Create a rule from plain values, such as the fields of a JSON object."""
    if kind not in RULE_TYPES:
        raise ValueError(
            f"There is no rule {kind!r}; the kinds are {', '.join(RULE_TYPES)}"
        )
    return RULE_TYPES[kind](model, column, **parameters)


def _build_rule_counts(
    model_name: str, df: DataFrame, rules: Sequence[Rule], row_counter_id: int
) -> DataFrame:
    """Explode each row of a model into count records.

    One record counts the row and lists the row-level rules it violates. Each candidate value or referenced
    parent key adds another.
    """
    count_structs = []
    counter_id_exprs = [str(row_counter_id)]
    flags = {}
    for rule_id, rule in enumerate(rules):
        if rule.model == model_name:
            flags[f"_suspect_{rule_id}"] = rule.suspects()
            if rule.failures:
                count_structs.append(
                    f"if(_suspect_{rule_id}, struct({rule_id}, string({rule.column}), 1, 0), NULL)"
                )
            else:
                counter_id_exprs.append(f"if(_suspect_{rule_id}, '{rule_id}', NULL)")
        if isinstance(rule, Relationship) and rule.parent_model == model_name:
            count_structs.append(
                f"struct({rule_id}, string({rule.parent_column}), 0, 1)"
            )
    count_structs.append(
        f"struct({_ROW_COUNT_ID}, concat_ws(' ', {', '.join(counter_id_exprs)}), 1, 0)"
    )
    inline_sql = f"inline(array({', '.join(count_structs)})) AS (counter, value, occurrences, parents)"
    return df.withColumns(flags).selectExpr(inline_sql).where("counter IS NOT NULL")


def check_rules(models: Frames, rules: Sequence[Rule]) -> DataFrame:
    """Evaluate the rules and return one row per rule, matching ``RESULT_SCHEMA``.

    Each model is evaluated once, however many rules it has. Its rows are exploded into count records,
    and a single aggregation by rule and value evaluates every rule type. Even relationships need no
    join, so partial aggregation reduces a hot key to one record per task before the shuffle.
    """
    parent_models = [
        rule.parent_model for rule in rules if isinstance(rule, Relationship)
    ]
    model_names = list(dict.fromkeys([rule.model for rule in rules] + parent_models))
    row_counter_ids = {
        name: len(rules) + index for index, name in enumerate(model_names)
    }
    count_records = union_by_name(
        _build_rule_counts(name, models[name], rules, row_counter_ids[name])
        for name in model_names
    )
    value_counts = count_records.groupBy("counter", "value").agg(
        F.expr("sum(occurrences) AS occurrences"), F.expr("sum(parents) AS parents")
    )
    failure_cases = " ".join(
        f"WHEN {rule_id} THEN {rule.failures}"
        for rule_id, rule in enumerate(rules)
        if rule.failures
    )
    counts = value_counts.selectExpr(
        f"CASE counter WHEN {_ROW_COUNT_ID} THEN occurrences {failure_cases} END AS count",
        f"explode(if(counter = {_ROW_COUNT_ID}, CAST(split(value, ' ') AS ARRAY<INT>), array(counter))) AS target",
    )
    totals = counts.groupBy("target").sum("count")
    rules_df = create_report_df(
        count_records.sparkSession,
        [
            (rule.model, rule.column, rule.kind, rule_id, row_counter_ids[rule.model])
            for rule_id, rule in enumerate(rules)
        ],
        "model string, column_name string, rule string, failure_counter int, row_counter int",
    )
    # The totals are small enough to broadcast: at most one row per rule and one per model.
    results = rules_df.join(
        F.broadcast(totals.toDF("row_counter", "rows_checked")), "row_counter", "left"
    )
    results = results.join(
        F.broadcast(totals.toDF("failure_counter", "failures")),
        "failure_counter",
        "left",
    )
    return results.fillna(0).selectExpr(
        "model",
        "column_name",
        "rule",
        "rows_checked",
        "failures",
        "failures = 0 AS passed",
    )
