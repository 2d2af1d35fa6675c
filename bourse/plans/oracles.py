"""DuckDB statements of what each job returns, keyed by job name.

Each statement runs over the lake's tables registered as views under their
table names. They restate the jobs' definitions in plain SQL, independently of
the Spark plans, and serve as checks of the jobs.
"""

from __future__ import annotations

from bourse.plans import backtests, feeds, market, reports, research, screens, trading, upkeep
from bourse.streaming import jobs as streaming

ORACLE_SQL = {
    "sector_flow_screen": screens.SECTOR_FLOW_SCREEN_SQL,
    "subindustry_flow_screen": screens.SUBINDUSTRY_FLOW_SCREEN_SQL,
    "top_group_history": screens.TOP_GROUP_HISTORY_SQL,
    "subindustry_group_history": screens.SUBINDUSTRY_GROUP_HISTORY_SQL,
    "group_flow_daily": screens.GROUP_FLOW_DAILY_SQL,
    "industry_flow_matrix": screens.INDUSTRY_FLOW_MATRIX_SQL,
    "top_net_buyers": screens.TOP_NET_BUYERS_SQL,
    "flow_buy_streaks": screens.FLOW_BUY_STREAKS_SQL,
    "nearest_sessions": screens.NEAREST_SESSIONS_SQL,
    "daily_returns": market.DAILY_RETURNS_SQL,
    "excess_return_vs_market": market.EXCESS_RETURN_VS_MARKET_SQL,
    "stock_extent": market.STOCK_EXTENT_SQL,
    "missing_quote_sessions": market.MISSING_QUOTE_SESSIONS_SQL,
    "daily_most_active": market.DAILY_MOST_ACTIVE_SQL,
    "price_history": market.PRICE_HISTORY_SQL,
    "quote_snapshot": market.QUOTE_SNAPSHOT_SQL,
    "dedupe_quotes": market.DEDUPE_QUOTES_SQL,
    "trading_calendar": market.TRADING_CALENDAR_SQL,
    "selection_lists": trading.SELECTION_LISTS_SQL,
    "round_trips": trading.ROUND_TRIPS_SQL,
    "strategy_win_ratio": trading.STRATEGY_WIN_RATIO_SQL,
    "rebalance_orders": trading.REBALANCE_ORDERS_SQL,
    "size_equal_lots": trading.SIZE_EQUAL_LOTS_SQL,
    "allocate_within_budget": trading.ALLOCATE_WITHIN_BUDGET_SQL,
    "fill_cash_flows": trading.FILL_CASH_FLOWS_SQL,
    "cash_ledger": trading.CASH_LEDGER_SQL,
    "position_ledger": trading.POSITION_LEDGER_SQL,
    "stop_loss_exits": trading.STOP_LOSS_EXITS_SQL,
    "mark_to_market": trading.MARK_TO_MARKET_SQL,
    "portfolio_attribution": trading.PORTFOLIO_ATTRIBUTION_SQL,
    "portfolio_drawdown": trading.PORTFOLIO_DRAWDOWN_SQL,
    "strategy_trip_stats": trading.STRATEGY_TRIP_STATS_SQL,
    "decode_listed_quotes": feeds.DECODE_LISTED_QUOTES_SQL,
    "decode_otc_quotes": feeds.DECODE_OTC_QUOTES_SQL,
    "decode_listed_flows": feeds.DECODE_LISTED_FLOWS_SQL,
    "decode_otc_flows": feeds.DECODE_OTC_FLOWS_SQL,
    "decode_listed_totals": feeds.DECODE_LISTED_TOTALS_SQL,
    "decode_otc_totals": feeds.DECODE_OTC_TOTALS_SQL,
    "decode_listed_index": feeds.DECODE_LISTED_INDEX_SQL,
    "decode_otc_index": feeds.DECODE_OTC_INDEX_SQL,
    "decode_listed_flow_summary": feeds.DECODE_LISTED_FLOW_SUMMARY_SQL,
    "decode_otc_flow_summary": feeds.DECODE_OTC_FLOW_SUMMARY_SQL,
    "stream_ingest_quotes": streaming.STREAM_INGEST_QUOTES_SQL,
    "research_panel": research.RESEARCH_PANEL_SQL,
    "rule_strategy_signals": research.RULE_STRATEGY_SIGNALS_SQL,
    "institution_cost_basis": research.INSTITUTION_COST_BASIS_SQL,
    "adjusted_prices": research.ADJUSTED_PRICES_SQL,
    "strategy_backtest": backtests.STRATEGY_BACKTEST_SQL,
    "strategy_search": backtests.STRATEGY_SEARCH_SQL,
    "factor_decile_returns": backtests.FACTOR_DECILE_RETURNS_SQL,
    "leader_forward_returns": backtests.LEADER_FORWARD_RETURNS_SQL,
    "repair_price_history": upkeep.REPAIR_PRICE_HISTORY_SQL,
    "capital_flow_tree": reports.CAPITAL_FLOW_TREE_SQL,
    "group_flow_momentum": reports.GROUP_FLOW_MOMENTUM_SQL,
    "quote_gap_days": reports.QUOTE_GAP_DAYS_SQL,
    "sector_leader_report": reports.SECTOR_LEADER_REPORT_SQL,
    "stream_sector_alerts": screens.SECTOR_FLOW_SCREEN_SQL,
}
