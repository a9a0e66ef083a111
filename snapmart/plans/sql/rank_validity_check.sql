SELECT source_path, row_position, id, market_cap_rank FROM clean WHERE market_cap_rank <= 0
