"""The streaming jobs. Each takes a stream and an output folder and returns its `Flow`.

Processing cost scales with batch size, not table size. Running totals are streaming aggregates.
Upserts write one row per key in the batch, which their `KeyedTable` merges with earlier versions.
The two jobs that must look up existing rows read only the key ranges that a batch touches.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from quarterlens import schemas
from quarterlens.functions import numbers
from quarterlens.functions.numbers import money_or_zero, money_sum
from quarterlens.functions.periods import PERIOD
from quarterlens.operators import constraints, ledger, merging, states, validation
from quarterlens.operators.merging import EXPENSE_KEY
from quarterlens.operators.ordering import top_k_per_group
from quarterlens.reporting import log_report, materialize_with_metrics, alias_columns
from quarterlens.schemas import DOUBLE, INT, LONG, MONEY, MONEY_SUM, TEXT, schema
from quarterlens.session import materialize, estimate_shuffle_partitions
from quarterlens.sources import archives, unpack
from quarterlens.sources.skipping import build_range_filter
from quarterlens.sources.versioned import CompactingTable, KeyedTable
from quarterlens.streaming.flow import Flow

ARCHIVE_EXPENSES_SCHEMA = schema(
    url=TEXT,
    member=TEXT,
    record_no=LONG,
    filer_id=TEXT,
    filed_name=TEXT,
    amount=MONEY_SUM,
)
INTAKE_LOG_SCHEMA = schema(
    url=TEXT, status=TEXT, data_members=LONG, expense_rows=LONG, amount_sum=MONEY_SUM
)
MERGED_EXPENSES_SCHEMA = schema(
    cnpj=TEXT, ano=INT, trimestre=INT, valor_despesas=MONEY, deliveries=LONG
)
ANNUAL_TOTALS_SCHEMA = schema(cnpj=TEXT, ano=INT, total_despesas=MONEY)
STATE_TOTALS_SCHEMA = schema(
    uf=TEXT, ano=INT, operator_count=LONG, total_despesas=MONEY_SUM
)
LATEST_GROWTH_SCHEMA = schema(
    cnpj=TEXT,
    ano=INT,
    trimestre=INT,
    period_expense=MONEY_SUM,
    growth_pct=DOUBLE,
    newest=ArrayType(schema(ano=INT, trimestre=INT, valor_despesas=MONEY)),
)


def ledger_totals(lines: DataFrame, output: str) -> Flow:
    """Incrementally aggregate expenses per filer and quarter into ``ledger_totals``."""
    totals = ledger.filer_totals(lines)
    return Flow.upserting(totals, list(ledger.FILER_PERIOD), output, "ledger_totals")


def quality_by_day(consolidated: DataFrame, output: str) -> Flow:
    """Incrementally aggregate data quality counts per received date into ``daily_quality``."""
    received_day = F.to_date("received_at").alias("received_day")
    grouped_by_day = validation.add_validation_flags(consolidated).groupBy(received_day)
    counts = grouped_by_day.agg(*alias_columns(validation.quality_counts())).drop(
        "valid_ids"
    )
    return Flow.upserting(counts, ["received_day"], output, "daily_quality")


def archive_intake(fetched: DataFrame, output: str) -> Flow:
    """Ingest each archive once into ``archive_expenses`` and log its status to ``intake_log``."""
    spark = fetched.sparkSession
    expenses = CompactingTable(
        spark, f"{output}/archive_expenses", ARCHIVE_EXPENSES_SCHEMA
    )
    intake_log = CompactingTable(spark, f"{output}/intake_log", INTAKE_LOG_SCHEMA)
    is_record = F.col("record_no") > 0
    is_unreadable = F.bool_or(F.col("problem") == unpack.UNREADABLE_ARCHIVE)

    def process_batch(batch: DataFrame, tag: str) -> None:
        entries = materialize(archives.extract_expense_entries(batch))
        archive_stats = entries.groupBy("url").agg(
            F.when(is_unreadable, "unreadable").otherwise("read").alias("status"),
            F.count_if(~is_record & F.isnotnull("member")).alias("data_members"),
            F.count_if(is_record).alias("expense_rows"),
            money_sum("amount").alias("amount_sum"),
        )
        expenses.append_once(entries.filter(is_record), tag)
        intake_log.append_once(archive_stats, tag)

    return Flow(fetched, process_batch, intake_log, output)


def land_lines_once(lines: DataFrame, output: str) -> Flow:
    """Append each line to ``landed_lines`` exactly once, however late its duplicates arrive.

    The target table serves as the deduplication state, which also makes batch replays idempotent.
    A batch is compared only with the existing ids in the ranges that it touches.

    Deduplication sorts whole rows, so they are first range-partitioned by id into partitions of
    bounded size. A larger batch thus produces more tasks rather than larger ones.
    """
    spark = lines.sparkSession
    path = f"{output}/landed_lines"
    table = CompactingTable(spark, path, schemas.LEDGER_LINES, sort_by=["line_id"])

    def repartition_by_id_range(rows: DataFrame) -> DataFrame:
        return rows.repartitionByRange(
            estimate_shuffle_partitions(spark, rows.count()), "line_id"
        )

    def filter_new_lines(batch: DataFrame) -> DataFrame:
        existing = table.read().filter(build_range_filter(batch, "line_id"))
        # Union existing ids with the batch; a join would shuffle both into the session's partition count.
        existing_ids = existing.select("line_id", F.lit(True).alias("has_landed"))
        combined = repartition_by_id_range(
            batch.unionByName(existing_ids, allowMissingColumns=True)
        )
        has_landed = F.count("has_landed").over(Window.partitionBy("line_id")) > 0
        return combined.withColumn("has_landed", has_landed).filter("NOT has_landed")

    def process_batch(batch: DataFrame, tag: str) -> None:
        new_lines = (
            filter_new_lines(batch)
            if table.live_paths()
            else repartition_by_id_range(batch)
        )
        table.append(ledger.without_copies(new_lines), tag)

    return Flow(lines, process_batch, table, output)


def registry_upsert(registry: DataFrame, stored: DataFrame, output: str) -> Flow:
    """Upsert into ``current_operators``, seeded from ``stored``; higher row ids take precedence."""
    spark = stored.sparkSession
    seed_rows = stored.withColumn("last_row_id", F.lit(None).cast(LONG))
    path = f"{output}/current_operators"
    operators = KeyedTable(
        spark, path, seed_rows.schema, ["cnpj"], _get_latest_populated_fields
    )
    # Invalid rows are grouped under a null tax id, so their count is checkpointed across restarts.
    cleaned = constraints.check_operators(registry).select(
        "row_id", F.when(constraints.is_accepted(), F.col("clean")).alias("clean")
    )
    latest = merging.latest_operator_fields(cleaned.select("row_id", "clean.*"))
    is_invalid = F.isnull("cnpj")

    def process_batch(batch: DataFrame, tag: str) -> None:
        changes, metrics = materialize_with_metrics(
            batch,
            changed_operators=F.count("cnpj"),
            failed_rows_so_far=F.max(F.when(is_invalid, F.col("rows"))),
        )
        operators.append(changes.filter(~is_invalid), tag)
        log_report(f"registry_upsert {tag}", metrics)

    operators.seed(seed_rows)
    return Flow(latest, process_batch, operators, output)


def expense_upsert(consolidated: DataFrame, stored: DataFrame, output: str) -> Flow:
    """Upsert the maximum value per operator and quarter into ``merged_expenses``.

    The table is seeded from ``stored``. Invalid rows are quarantined in ``refused_rows``.
    """
    spark = stored.sparkSession
    invalid_rows = constraints.get_invalid_rows(
        constraints.check_expenses(consolidated)
    )
    quarantine = CompactingTable(spark, f"{output}/refused_rows", invalid_rows.schema)

    def aggregate_by_key(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*EXPENSE_KEY).agg(
            F.max("valor_despesas").alias("valor_despesas"),
            F.sum("deliveries").alias("deliveries"),
        )

    def process_batch(batch: DataFrame, tag: str) -> None:
        checked = materialize(constraints.check_expenses(batch))
        quarantine.append_once(constraints.get_invalid_rows(checked), tag)
        valid_rows = constraints.get_accepted_rows(checked).withColumn(
            "deliveries", F.lit(1)
        )
        expenses.append_once(aggregate_by_key(valid_rows), tag)

    expenses = KeyedTable(
        spark,
        f"{output}/merged_expenses",
        MERGED_EXPENSES_SCHEMA,
        EXPENSE_KEY,
        aggregate_by_key,
    )
    expenses.seed(aggregate_by_key(stored.withColumn("deliveries", F.lit(0))))
    return Flow(consolidated, process_batch, expenses, output)


def state_totals(consolidated: DataFrame, operators: DataFrame, output: str) -> Flow:
    """Incrementally update yearly ``state_totals`` with increases in operators' annual totals."""
    spark = operators.sparkSession
    annual_table = KeyedTable(
        spark, f"{output}/annual_figures", ANNUAL_TOTALS_SCHEMA, ["cnpj", "ano"]
    )
    totals_table = KeyedTable(
        spark, f"{output}/state_totals", STATE_TOTALS_SCHEMA, ["uf", "ano"]
    )
    total = F.col("total_despesas")
    previous_total = F.col("before")
    is_new_or_increased = previous_total.isNull() | (total > previous_total)

    def process_batch(batch: DataFrame, tag: str) -> None:
        valid_rows = constraints.get_accepted_rows(constraints.check_expenses(batch))
        incoming = materialize(states.compute_annual_totals(valid_rows))
        range_filter = build_range_filter(incoming, "cnpj")
        existing = (
            annual_table.read()
            .filter(range_filter)
            .withColumnRenamed("total_despesas", "before")
        )
        changes = materialize(
            existing.join(incoming, annual_table.keys, "right").filter(
                is_new_or_increased
            )
        )
        deltas = changes.join(operators.filter(range_filter), "cnpj", "left").select(
            F.coalesce("uf", F.lit(states.UNKNOWN)).alias("uf"),
            "ano",
            previous_total.isNull().cast(LONG).alias("operator_count"),
            (total - money_or_zero(previous_total, MONEY)).alias("total_despesas"),
        )
        updated_totals = (
            totals_table.read()
            .unionByName(deltas)
            .groupBy(*totals_table.keys)
            .agg(
                F.sum("operator_count").alias("operator_count"),
                money_sum(total).alias("total_despesas"),
            )
        )
        # Deltas are computed against the previous annual totals, so commit that table last.
        totals_table.append_once(updated_totals, tag)
        annual_table.append_once(changes, tag)

    return Flow(consolidated, process_batch, totals_table, output)


def latest_growth(consolidated: DataFrame, output: str) -> Flow:
    """Upsert each operator's latest period expense and growth into ``latest_growth``.

    Each row stores the operator's three latest periods in ``newest``. An older period can never
    re-enter that set, so a late or corrected quarter only needs to be compared with these.
    """
    spark = consolidated.sparkSession
    amount = F.col("valor_despesas")

    def merge_growth_rows(rows: DataFrame) -> DataFrame:
        return _compute_latest_growth(rows.select("cnpj", F.inline("newest")))

    def process_batch(batch: DataFrame, tag: str) -> None:
        valid_rows = constraints.get_accepted_rows(constraints.check_expenses(batch))
        table.append_once(_compute_latest_growth(valid_rows.filter(amount > 0)), tag)

    table = KeyedTable(
        spark,
        f"{output}/latest_growth",
        LATEST_GROWTH_SCHEMA,
        ["cnpj"],
        merge_growth_rows,
    )
    return Flow(consolidated, process_batch, table, output)


def _get_latest_populated_fields(operators: DataFrame) -> DataFrame:
    def get_latest_non_null(field: str) -> Column:
        return F.max_by(field, F.when(F.isnotnull(field), F.col("version"))).alias(
            field
        )

    return operators.groupBy("cnpj").agg(
        *map(get_latest_non_null, (*merging.OPERATOR_FIELDS, "last_row_id"))
    )


def _compute_latest_growth(expenses: DataFrame) -> DataFrame:
    """Return one `LATEST_GROWTH_SCHEMA` row per operator in ``expenses``."""
    amount = F.col("valor_despesas")
    latest_periods = F.col("newest")
    latest, previous, second_previous = (
        money_or_zero(F.get(latest_periods, lag)["valor_despesas"]) for lag in range(3)
    )
    max_per_period = expenses.groupBy(*EXPENSE_KEY).agg(
        F.max(amount).alias("valor_despesas")
    )
    return (
        top_k_per_group(max_per_period, ["cnpj"], 3, *map(F.desc, PERIOD))
        .groupBy("cnpj")
        .agg(
            F.sort_array(F.collect_list(F.struct(*PERIOD, amount)), asc=False).alias(
                "newest"
            )
        )
        .withColumns(
            {
                "ano": latest_periods[0]["ano"],
                "trimestre": latest_periods[0]["trimestre"],
                "period_expense": latest - previous,
                "growth_pct": numbers.growth_percent(
                    latest - previous, previous - second_previous
                ),
            }
        )
    )
