from marketloom.cli import main

raise SystemExit(main())
