SELECT report_id, strftime(make_timestamp(epoch_us(t)), '%d/%m/%Y %H:%M:%S') AS txt FROM ais_reports WHERE t IS NOT NULL
