SELECT *, printf('INV%04d', row_number() OVER (ORDER BY po_id)) AS inv_id FROM {goods_receipts}
