"""Catalog of all runnable jobs, keyed by name."""

from duebook.plans import (
    batch,
    dashboard,
    deliveries,
    evaluation,
    histories,
    ledger,
    notices,
    questions,
    registry,
    reports,
    scoring,
    strategy,
    training,
    updates,
)
from duebook.streaming import bills as bill_streams
from duebook.streaming import deliveries as delivery_streams
from duebook.streaming import questions as question_streams
from duebook.streaming import registry as registry_streams

TOPICS = {
    "Whole batch": batch.JOBS,
    "Scheduled updates": updates.JOBS,
    "Ledger and currency": ledger.JOBS,
    "Delivered files": deliveries.JOBS,
    "Registry": registry.JOBS,
    "Reports": reports.JOBS,
    "Dashboard": dashboard.JOBS,
    "Notices": notices.JOBS,
    "Repayment histories": histories.JOBS,
    "Training": training.JOBS,
    "Model evaluation": evaluation.JOBS,
    "Ranking": scoring.JOBS,
    "Recovery strategies": strategy.JOBS,
    "Questions": questions.JOBS,
    "Streams": (
        *bill_streams.JOBS,
        *registry_streams.JOBS,
        *delivery_streams.JOBS,
        *question_streams.JOBS,
    ),
}

JOBS = {job.__name__: job for jobs in TOPICS.values() for job in jobs}
