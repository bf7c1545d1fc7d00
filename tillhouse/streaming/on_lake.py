"""Registry of the streaming jobs that run on a lake's bronze layer."""

from __future__ import annotations

from tillhouse.sources.lake import Lake
from tillhouse.streaming.base import StreamingJob
from tillhouse.streaming.customers import CustomerHistoryStream
from tillhouse.streaming.loads import LoadMonitorStream
from tillhouse.streaming.orders import (
    CheckoutMatchStream,
    DailyGmvStream,
    SilverOrdersStream,
)
from tillhouse.streaming.page_views import (
    SlidingPageCountsStream,
    UniquePageViewsStream,
    VisitsStream,
)

STREAMS = {
    "silver_orders": SilverOrdersStream,
    "daily_gmv": DailyGmvStream,
    "checkout_matches": CheckoutMatchStream,
    "unique_page_views": UniquePageViewsStream,
    "page_counts": SlidingPageCountsStream,
    "visits": VisitsStream,
    "customer_history": CustomerHistoryStream,
    "load_monitor": LoadMonitorStream,
}


def open_stream(lake: Lake, name: str) -> StreamingJob:
    """Create the named job from `STREAMS`, with its checkpoint and tables under the marts root."""
    job_class = STREAMS[name]
    extra_args = (lake, lake.bronze) if job_class is SilverOrdersStream else ()
    return job_class(lake.bronze, lake.mart_path(f"streams/{name}"), *extra_args)
