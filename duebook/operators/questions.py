"""Answer a table of questions in one batch, so the number of ledger scans does not grow with the question count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    first,
    lit,
    lower,
    nullif,
    regexp_extract,
    sort_array,
    struct,
    when,
)

from duebook.functions.money import TOTAL_TYPE, format_money
from duebook.functions.text import contains_any, fill_template, format_value
from duebook.operators import reports
from duebook.operators.currency import RAND
from duebook.operators.frames import OVERALL, unpivot_cases
from duebook.operators.joins import lookup_join, salted_join, split_by_bloom_filter
from duebook.operators.sizing import fits_broadcast
from duebook.schemas import ACCOUNT_COLUMNS
from duebook.sources.workspace import checkpointed

# Intents in order of precedence, with keywords that are matched anywhere in the lower-cased question.
INTENT_KEYWORDS = {
    "critical": ("critical", "flagged", "alert"),
    "profit": ("profit", "loss"),
    "blacklist": ("blacklist",),
    "average": ("average", "mean balance"),
    "count": ("how many accounts", "total accounts"),
    "top": ("top", "largest", "biggest"),
}

# Keywords that scope a question to alerted accounts, and the pattern that extracts a debtor id.
ALERTED_KEYWORDS = ("flagged", "critical", "worth pursuing")
DEBTOR_PATTERN = r"(?i)debtor[_\s]?([0-9]+)"

HELP_MESSAGE = (
    "Try asking about critical or flagged accounts, profit or loss, the blacklist, the average balance, "
    "total accounts or the top balances."
)

SUMMARY_CONTEXT_TEMPLATE = """Figures for {subject}:
Accounts: {accounts}
Critical alerts (flagged and still owing): {critical_alerts}
Outstanding balance (amount still owed): {outstanding}
Net profit (negative is a loss): {profit}
Accounts per risk tier: {tier_breakdown}
Blacklisted accounts: {blacklisted_accounts}
Accounts with external debts: {external_debt_accounts}"""

PROMPT_TEMPLATE = """You help the analysts of a debt-collection office. Answer briefly from the figures below, \
and say so if they do not hold the answer.

{context}

Question: {question}"""


def classify_intent(question: Column) -> Column:
    """Return the first intent with a keyword in the question, defaulting to ``help``."""
    text = lower(question)
    return coalesce(
        *(
            when(contains_any(text, keywords), intent)
            for intent, keywords in INTENT_KEYWORDS.items()
        ),
        lit("help"),
    )


def extract_debtor_id(question: Column) -> Column:
    """Extract the first debtor id in the question; null if there is none or it overflows a bigint."""
    # A failed cast incurs the cost of an exception, so convert the empty string of a non-match to null first.
    return nullif(regexp_extract(question, DEBTOR_PATTERN, 1), lit("")).try_cast(
        "bigint"
    )


def answer_questions(
    questions: DataFrame, kpis: DataFrame, top_balances: DataFrame, currency: str = "$"
) -> DataFrame:
    """Add a keyword-matched answer to each question, from the ``portfolio_kpis`` and ``top_balances`` reports."""
    # Safe to broadcast: one row per intent.
    answers = _build_kpi_answers(kpis, currency).unionByName(
        _build_top_balances_answer(top_balances, currency), allowMissingColumns=True
    )
    classified = questions.withColumn("intent", classify_intent(col("question")))
    return classified.join(broadcast(answers), "intent", "left").select(
        *questions.columns, "intent", "accounts", "amount", "top_ids", "answer"
    )


def filter_mentioned_debtors(ledger: DataFrame, questions: DataFrame) -> DataFrame:
    """Filter a raw or unified ledger to the debtors mentioned in any question."""
    debtor_ids = checkpointed(
        questions.select(
            extract_debtor_id(col("question")).alias("debtor_id")
        ).distinct()
    )
    candidates = (
        ledger
        if fits_broadcast(debtor_ids)
        else split_by_bloom_filter(ledger, debtor_ids.dropna(), ["debtor_id"])[0]
    )
    return lookup_join(candidates, debtor_ids, ["debtor_id"], "semi")


def lookup_accounts(questions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one row per question and account of the debtor it mentions."""
    mentions = questions.select(
        "question_id", extract_debtor_id(col("question")).alias("debtor_id")
    )
    return salted_join(mentions, accounts, "debtor_id").select(
        "question_id", *accounts.columns
    )


def join_question_metrics(
    questions: DataFrame, by_debtor: DataFrame, by_scope: DataFrame
) -> DataFrame:
    """Add ``scope``, ``debtor_id`` and the corresponding metrics to each question.

    ``by_debtor`` has one row per ``debtor_id``, and ``by_scope`` has the same metrics for the two scopes of
    ``portfolio_summary``. A question that mentions no known debtor falls back to the ``alerted`` or ``all`` scope.
    """
    metrics = struct(*(name for name in by_debtor.columns if name != "debtor_id"))
    question = col("question")
    fallback_scope = when(
        contains_any(lower(question), ALERTED_KEYWORDS), reports.ALERTED_SCOPE
    ).otherwise(OVERALL)
    parsed = questions.withColumns(
        {"debtor_id": extract_debtor_id(question), "scope": fallback_scope}
    )
    # Safe to broadcast: two rows.
    scope_metrics = broadcast(by_scope.select("scope", metrics.alias("of_scope")))
    is_known_debtor = col("of_debtor").isNotNull()
    return (
        lookup_join(
            parsed,
            by_debtor.select("debtor_id", metrics.alias("of_debtor")),
            ["debtor_id"],
        )
        .join(scope_metrics, "scope", "left")
        .withColumn("figures", coalesce("of_debtor", "of_scope"))
        .select(
            *questions.columns,
            when(is_known_debtor, "debtor").otherwise(col("scope")).alias("scope"),
            when(is_known_debtor, col("debtor_id")).alias("debtor_id"),
            "figures.*",
        )
    )


def build_question_context(
    questions: DataFrame,
    accounts: DataFrame,
    mentioned_accounts: DataFrame | None = None,
    currency: str = "$",
) -> DataFrame:
    """Add summary metrics to each question via ``join_question_metrics``, and render them as text in ``context``.

    A debtor with a single account is described by that account's values. ``mentioned_accounts`` can restrict the
    per-debtor aggregation to debtors mentioned in questions; ``accounts`` may then be the ledger's ``subtotals``.
    """
    first_account = first(struct(*ACCOUNT_COLUMNS)).alias("account")
    field_lines = (
        fill_template(name + ": {value}", value=col(f"account.{name}"))
        for name in ACCOUNT_COLUMNS
    )
    unit = "Rand" if currency.strip() == RAND.prefix else currency.strip()
    detail = concat_ws(
        "\n", lit(f"The debtor's only account (amounts in {unit}):"), *field_lines
    )
    summary = _format_summary(
        fill_template("debtor {id}", id=col("debtor_id")), currency
    )
    by_debtor = (
        (accounts if mentioned_accounts is None else mentioned_accounts)
        .groupBy("debtor_id")
        .agg(*reports.summary_aggregates(), first_account)
        # Checkpoint because the join reads these metrics twice if many questions mention the same debtor, or none.
        .transform(checkpointed)
        .withColumn("context", when(col("accounts") == 1, detail).otherwise(summary))
        .drop("account")
    )
    by_scope = reports.portfolio_summary(accounts).withColumn(
        "context",
        _format_summary(
            fill_template("{scope} accounts", scope=col("scope")), currency
        ),
    )
    return join_question_metrics(questions, by_debtor, by_scope)


def with_prompts(contexts: DataFrame, template: str = PROMPT_TEMPLATE) -> DataFrame:
    """Add ``prompt`` to the result of ``build_question_context``: an instruction, the context, then the question."""
    question = coalesce("question", lit(""))
    return contexts.withColumn(
        "prompt", fill_template(template, context=col("context"), question=question)
    )


def _format_summary(subject: Column, currency: str) -> Column:
    count_cols = (
        "accounts",
        "critical_alerts",
        "tier_breakdown",
        "blacklisted_accounts",
        "external_debt_accounts",
    )
    return fill_template(
        SUMMARY_CONTEXT_TEMPLATE,
        subject=subject,
        outstanding=format_money(col("total_outstanding"), currency),
        profit=format_money(col("total_net_profit"), currency),
        **{name: col(name) for name in count_cols},
    )


def _build_kpi_answers(kpis: DataFrame, currency: str) -> DataFrame:
    """Build the answers derived from the portfolio KPIs, plus the help message."""
    money_cols = ("critical_exposure", "verdict_amount", "average_balance")
    fields = {
        name: format_money(col(name), currency) if name in money_cols else col(name)
        for name in kpis.columns
    }

    def build_answer(
        template: str, count: str | None = None, amount: str | None = None
    ) -> dict[str, Column]:
        return {
            "accounts": (col(count) if count else lit(None)).cast("bigint"),
            "amount": (col(amount) if amount else lit(None)).cast(TOTAL_TYPE),
            "answer": fill_template(template, **fields),
        }

    answers = {
        "critical": build_answer(
            "{critical_alerts} accounts have a critical alert and together owe {critical_exposure}.",
            count="critical_alerts",
            amount="critical_exposure",
        ),
        "profit": build_answer(
            "The portfolio has made a {profit_verdict} of {verdict_amount}.",
            amount="total_net_profit",
        ),
        "blacklist": build_answer(
            "{blacklisted_accounts} of the {total_accounts} accounts belong to blacklisted debtors.",
            count="blacklisted_accounts",
        ),
        "average": build_answer(
            "An account's balance is {average_balance} on average.",
            amount="average_balance",
        ),
        "count": build_answer(
            "The portfolio holds {total_accounts} accounts.", count="total_accounts"
        ),
        "help": build_answer(HELP_MESSAGE),
    }
    return unpivot_cases(kpis, "intent", answers)


def _build_top_balances_answer(top_balances: DataFrame, currency: str) -> DataFrame:
    line = fill_template(
        "{place}. debtor {id} ({name}): {amount}",
        place=col("place"),
        id=col("debtor_id"),
        name=col("debtor_name"),
        amount=format_money(col("remaining_balance"), currency),
    )
    entry = struct(
        "place", format_value(col("debtor_id")).alias("id"), line.alias("line")
    )
    top = top_balances.agg(sort_array(collect_list(entry)).alias("top"))
    return top.select(
        lit("top").alias("intent"),
        array_join("top.id", ",").alias("top_ids"),
        concat_ws("\n", lit("The largest balances:"), "top.line").alias("answer"),
    )
