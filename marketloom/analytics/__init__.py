"""Analyses of prices, funds, macro conditions, mining margins and market events, computed across all assets.

Throughout this package, ``closes`` has one positive ``close_price`` per ``asset_id`` and ``price_date``, and ``quotes``
has one ``close_price`` per ``symbol`` and ``quote_date``.
"""
