"""Registry of the reports and live tables exposed by the CLI, keyed by name."""

from orderloom.learning import complaints, forecast, outcomes, zones
from orderloom.models import histories, tables
from orderloom.quality import (
    checkpoints,
    consistency,
    diagnostics,
    drift,
    reconciliation,
)
from orderloom.reports import (
    buyers,
    delivery,
    products,
    promises,
    routes,
    sales,
    sellers,
)
from orderloom.streaming.monitor import PaymentMonitor
from orderloom.streaming.orders import CurrentOrders, OverdueOrders, UnpaidOrders
from orderloom.streaming.totals import DailySales, SellerTotals

REPORTS = {
    report.__name__: report
    for report in (
        sales.gmv_daily,
        sales.gmv_monthly,
        sales.revenue_on_day,
        sales.gmv_restatement,
        sales.ticket_by_state_category,
        sales.gmv_subtotals,
        sales.payment_mix,
        delivery.daily_scorecard,
        delivery.delivery_rate,
        delivery.on_time_rate,
        delivery.cycle_time,
        delivery.cycle_time_approx,
        delivery.fulfilment_stage_times,
        delivery.review_score_by_delay,
        delivery.open_order_backlog,
        promises.delivery_survival,
        promises.promise_calibration,
        routes.delivery_lanes,
        routes.freight_by_distance,
        sellers.seller_scores,
        sellers.gmv_seller_bridge,
        sellers.seller_shipping_deadlines,
        sellers.seller_adjusted_delivery_days,
        buyers.buyer_cohorts,
        buyers.buyer_value,
        buyers.distinct_buyers_approx,
        buyers.buyer_identity_groups,
        products.top_products_by_category,
        products.products_bought_together,
        histories.order_status_history,
        histories.seller_address_history,
        histories.product_category_history,
        tables.zip_locations,
        checkpoints.order_item_quarantine,
        diagnostics.duplicate_keys,
        diagnostics.unexpected_values,
        diagnostics.cast_failures,
        diagnostics.raw_column_profile,
        diagnostics.dominant_keys_approx,
        drift.load_volume_anomalies,
        drift.load_lag,
        drift.value_drift,
        consistency.order_timeline_checks,
        consistency.status_regressions,
        consistency.address_conflicts,
        reconciliation.layer_reconciliation,
        reconciliation.payment_reconciliation,
        reconciliation.untranslated_categories,
        reconciliation.revenue_reconciliation,
        outcomes.late_delivery_model,
        outcomes.delivery_days_model,
        outcomes.low_review_model,
        forecast.gmv_forecast,
        zones.delivery_zones,
        complaints.review_complaint_topics,
    )
}

LIVE_TABLES = {
    table.name: table
    for table in (
        CurrentOrders,
        OverdueOrders,
        UnpaidOrders,
        DailySales,
        SellerTotals,
        PaymentMonitor,
    )
}
