"""Registry of streaming jobs, keyed by name."""

from crosstick.streaming import alerts, delivery, depth, feed, lateness, signals, views
from crosstick.streaming.job import LiveJob

LIVE_JOBS: dict[str, type[LiveJob]] = {
    job_class.name: job_class
    for job_class in (
        signals.QuoteSignals,
        lateness.MaxWatermarkSignals,
        lateness.MinWatermarkSignals,
        signals.SignalRollup,
        alerts.SignalAlerts,
        alerts.StaleFeedAlerts,
        depth.DepthSignals,
        depth.BestDepthSignals,
        depth.ConfirmedSignals,
        views.TradeWindows,
        views.LatestSpread,
        delivery.LateDataReport,
        delivery.EventRouter,
        delivery.EventArchiver,
        feed.FeedArchiver,
        feed.FeedSignals,
    )
}
