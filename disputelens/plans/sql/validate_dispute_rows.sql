SELECT dispute_id, source_file, received_at, reasons FROM checked WHERE len(reasons) > 0
