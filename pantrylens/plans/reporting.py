"""Logging and reporting of job metrics."""

import logging
from typing import Any

Report = dict[str, Any]

logger = logging.getLogger("pantrylens")


def report(job_name: str, **metrics: Any) -> Report:
    """Log and return the metrics of a completed job or batch."""
    logger.info(
        "%s: %s",
        job_name,
        ", ".join(f"{name}={value}" for name, value in metrics.items()),
    )
    return metrics
