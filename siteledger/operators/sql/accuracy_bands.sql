SELECT cat_id, material_category, accuracy_pct, band FROM {inventory_accuracy_by_category}
