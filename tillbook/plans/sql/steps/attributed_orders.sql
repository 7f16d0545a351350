SELECT * FROM current_orders JOIN copy_channels USING (fetch_seq)
