"""Writers: versioned history, dated backups and the spreadsheet export."""
