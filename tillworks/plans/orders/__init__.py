"""Order totals, history, statuses and fulfilment."""
