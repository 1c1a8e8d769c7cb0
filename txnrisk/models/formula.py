"""Models stored as numeric parameters: an intercept, linear coefficients and weighted decision trees.

Each model is translated into a SQL expression that Spark compiles with the query. Scoring needs no
join, shuffle or Python worker, and constant folding prunes branches that split on constant features.
This suits ensembles of a few thousand nodes; serve larger ones as MLlib pipelines.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import exp, expr

from txnrisk.functions.values import quoted
from txnrisk.operators.features import CategoryMeans

# Multiplier from raw score to fraud log-odds. A random forest's raw score is already a probability.
LOG_ODDS_SCALE = {"GBT": 2.0, "LR": 1.0, "RF": None}


@dataclass(frozen=True)
class FormulaModel:
    """A model scored as a SQL expression. Corresponds to one ``schemas.SAVED_MODEL`` row."""

    name: str
    inputs: Sequence[str]
    intercept: float
    coefficients: Sequence[float]
    trees: Sequence[Row]
    means: CategoryMeans

    @classmethod
    def from_row(cls, row: Row) -> FormulaModel:
        if row.model not in LOG_ODDS_SCALE:
            raise ValueError(
                f"Unknown kind of model {row.model!r}; known kinds are {sorted(LOG_ODDS_SCALE)}"
            )
        means = CategoryMeans(
            {entry.category: entry.mean_amt for entry in row.category_means},
            row.overall_mean,
        )
        return cls(
            row.model, row.input_cols, row.intercept, row.coefficients, row.trees, means
        )

    def with_probability(self, df: DataFrame) -> DataFrame:
        """Add the fraud ``probability`` column. ``df`` must contain the model's input columns."""
        return df.withColumn(
            "probability", self.probability_of(expr(" + ".join(self._terms)))
        )

    def with_staged_scores(self, df: DataFrame) -> DataFrame:
        """Add ``staged_scores``, the cumulative raw score after each tree. Each tree is evaluated once."""
        term_refs = [f"_terms[{index}]" for index in range(len(self._terms))]
        stages_sql = ", ".join(
            " + ".join(term_refs[: num_trees + 1])
            for num_trees in range(1, len(term_refs))
        )
        terms_df = df.withColumn("_terms", expr(f"array({', '.join(self._terms)})"))
        return terms_df.withColumn(
            "staged_scores", expr(f"CAST(array({stages_sql}) AS array<double>)")
        ).drop("_terms")

    def probability_of(self, raw_score: Column) -> Column:
        scale = LOG_ODDS_SCALE[self.name]
        return raw_score if scale is None else 1 / (1 + exp(raw_score * -scale))

    @cached_property
    def _terms(self) -> list[str]:
        """SQL expressions that sum to the raw score: the linear term, then one term per tree."""
        products = (
            f"{_double_literal(weight)} * {quoted(name)}"
            for weight, name in zip(self.coefficients, self.inputs)
        )
        linear_term = " + ".join([_double_literal(self.intercept), *products])
        if not self.trees:
            return [linear_term]
        # Whole-stage codegen fuses the trees into a method too large to JIT-compile, which runs five
        # times slower. This identity transform makes Spark generate many small methods instead.
        unfused_term = f"transform(array({linear_term}), term -> term)[0]"
        return [
            unfused_term,
            *(
                f"{_double_literal(tree.tree_weight)} * {self._branch(tree.nodes, 0)}"
                for tree in self.trees
            ),
        ]

    def _branch(self, nodes: Sequence[Row], index: int) -> str:
        node = nodes[index]
        if node.input_no < 0:
            return _double_literal(node.leaf_value)
        split_condition = (
            f"{quoted(self.inputs[node.input_no])} <= {_double_literal(node.threshold)}"
        )
        return f"IF({split_condition}, {self._branch(nodes, node.left_no)}, {self._branch(nodes, node.right_no)})"


def _double_literal(value: float) -> str:
    """Format ``value`` as a SQL double literal without losing precision."""
    return f"{value!r}D" if math.isfinite(value) else f"double('{value}')"
