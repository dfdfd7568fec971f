SELECT any_value(mean_saving_pct) AS mean_saving_pct FROM {saving_bands}
