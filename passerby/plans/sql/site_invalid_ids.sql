SELECT sheet, row_no, raw_id FROM sheet_ids WHERE site_id IS NULL
