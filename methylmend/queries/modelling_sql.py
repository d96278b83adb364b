"""DuckDB SQL equivalents of the ``modelling`` queries that do not require a fitted model."""

from methylmend.queries.shared_sql import WITH_STAGES

TRAINING_SET = f"{WITH_STAGES} SELECT * FROM training"

SCORING_SET = f"{WITH_STAGES} SELECT * FROM scoring"
