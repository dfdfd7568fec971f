SELECT quote_id, gst_compliant, selected FROM {build_vendor_quotations}
