SELECT quote_id, cat_id, quoted_price_inr, saving_vs_avg_pct FROM {build_vendor_quotations}
