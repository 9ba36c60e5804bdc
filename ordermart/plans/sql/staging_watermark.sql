SELECT watermark FROM staging_mark
